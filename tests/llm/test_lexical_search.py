"""The interval search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from salespark.llm import lexical_search


def brute_force(docs, items, k):
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    counted = [(i, Counter(words(t))) for i, t in docs]
    held = [c for _, c in counted if c]
    n_docs, n_words, df = len(held), sum(c.total() for c in held), Counter(w for c in held for w in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counted:
            norm = 25 + 75 * c.total() * n_docs // n_words if c else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * norm))
                        for w in words(text) if c[w])
            scored += [(-score, doc_id)] if score else []
        found += [(item_id, r, d, -s) for r, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


def made_up_texts(rng, n, length):
    """Made-up words, some frequent and most of them rare."""
    vocabulary = ["".join(rng.choice("abcdeÜñ1") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    return [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=rng.randint(0, length))) for _ in range(n)]


@pytest.mark.parametrize("shard, blocks", [(1 << 20, 1 << 20), (300, 1 << 20), (2000, 400)])
def test_equals_brute_force(spark, monkeypatch, shard, blocks):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", shard)
    rng = random.Random(shard)
    texts = made_up_texts(rng, 300, 80)
    texts += [texts[5]] * 40 + [None, "", " .,!", "a" * 3000, texts[7].upper(), texts[8] + " " + texts[9]]
    docs = [(1000 - i, t) for i, t in enumerate(texts)]
    items = list(enumerate(made_up_texts(rng, 20, 30))) + [(50, texts[5]), (51, texts[8]), (52, None), (53, ""), (54, "zzz"), (55, "a a a")]
    got = lexical_search.rank_documents(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int").repartition(3),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id int, text string, score int"), 7, blocks)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 7)


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.rank_documents(docs.where("false"), items).count() == 0
    assert lexical_search.rank_documents(docs, items.where("false")).count() == 0


def test_most_documents_are_never_scored():
    import numpy as np
    rng = np.random.default_rng(1)
    n, words = 20_000, 200
    tf = (rng.random((n, words)) < 1 / np.arange(1, words + 1)).astype(np.int64)
    tf[rng.choice(n, 10, False), -30:] = 1
    doc, term = np.nonzero(tf)
    shard = lexical_search.Shard(np.arange(n), tf.sum(1), doc, term, tf[doc, term], n, int(tf.sum()))
    looked, maxima = [], shard.maxima
    shard.maxima = lambda start, end: looked.append(len(start)) or maxima(start, end)
    query = lexical_search.Query(0, np.arange(words - 30, words), np.full(30, 5000))
    found = shard.search(query, 10)
    assert {d for _, d in found} == set(np.argsort(-tf[:, -30:].sum(1), kind="stable")[:10]) and sum(looked) < n / 4
