"""Removed bytes against comparing every string of the corpus."""

import random
from collections import Counter

import pytest

from salespark.llm import suffix_dedup
from salespark.session import materialize


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    result = []
    for t in data:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        result.append(bytes(b for b, g in zip(t, gone) if not g))
    return result


def made_up_texts(seed):
    """Made-up texts: copies, copies with edits, shared passages, runs and repeats inside one text."""
    rng = random.Random(seed)
    words = lambda n: " ".join("".join(rng.choice("abcdeü") for _ in range(rng.randint(1, 7))) for _ in range(n))
    texts, passage = [words(rng.randint(0, 120)) for _ in range(40)], words(25)
    for _ in range(30):
        copy = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            if copy:
                copy[rng.randrange(len(copy))] = rng.choice("xyz")
        texts.append("".join(copy))
    texts += [words(9) + passage[rng.randint(0, 30):] + words(8) for _ in range(12)]
    texts += [None, "", "a" * 150, "a" * 61, "ab" * 90, words(3) + "ab" * 50, passage + words(4) + passage, texts[3], texts[3]]
    return texts


@pytest.mark.parametrize("seed, length", [(1, 60), (2, 60), (3, 100)])
def test_equals_brute_force(spark, seed, length):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string, text_id int")
    rows = suffix_dedup.remove_repeats(docs, length).collect()
    got = {r.doc.text_id: bytes(r.kept) for r in rows}
    assert len(rows) == len(texts) and [got[i] for i in range(len(texts))] == brute_force(texts, length)
    assert all(len((r.doc.text or "").encode()) == len(r.kept) + r.n_removed for r in rows)


def test_one_passage_in_different_texts_is_counted_before_it_moves(spark):
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choice("abcde") for _ in range(5)) for _ in range(n))
    passage = words(20)
    texts = [words(30) + passage + words(30) for _ in range(50)]
    rows = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(texts)], "text_id long, text binary")
    spans = suffix_dedup.repeated_spans(rows, 60)
    plan = spans._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "hashpartitioning(rank" not in plan
    found = spans.groupBy("text_id").agg({"start": "min", "end": "max"}).collect()
    assert len(found) == 50 and all(r["max(end)"] - r["min(start)"] >= len(passage) for r in found)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeats(docs).count() == 0


def test_no_task_needs_two_python_workers(spark, monkeypatch):
    plans = []

    def stored(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label)
    monkeypatch.setattr(suffix_dedup, "materialize", stored)
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"a {passage} b"), (2, f"c {passage} d")], "doc_id long, text string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        assert {r.text for r in suffix_dedup.without_repeated_passages(docs).collect()} == {"a b", "c d"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    for plan in plans:
        chained = 0
        for step in plan.splitlines():
            chained = 0 if "Exchange" in step or "Union" in step else chained + ("MapInArrow" in step)
            assert chained < 2, plan
