"""Groups of equal texts against grouping the texts themselves."""

import hashlib
import random

import pytest

from salespark.llm import exact_dedup


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    return sorted((i, max(groups[lowered(t)]), len(groups[lowered(t)]), i == max(groups[lowered(t)]),
                   hashlib.sha256(lowered(t).encode()).hexdigest()) for i, t in rows)


def made_up_rows():
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choice("abcdeÄß\n") for _ in range(rng.randint(1, 7))) for _ in range(n))
    texts = [words(rng.choice([0, 3, 400, 6000])) for _ in range(30)]
    texts += [t.upper().replace("Ä", "ä") for t in texts[:9]] + [texts[3][:-1], "x" + texts[4], texts[5] + "\n"]
    texts += [None, "", " ", "Ä", "ä", "x" * 40_000, "X" * 40_000, "x" * 40_001] + [texts[2]] * 50
    return [(7 * i % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("bits", [64, 3])
def test_equals_grouping_by_text_even_where_hashes_collide(spark, bits):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "a", 0) for i, t in rows], "doc_id long, text string, recipe string, salt int")
    assert sorted(map(tuple, exact_dedup.equal_texts(docs, hash_bits=bits).collect())) == brute_force(rows)


def test_chunks_are_the_text_and_follow_the_content(spark):
    text = next(t for _, t in made_up_rows() if t and len(t) > 20_000 and "ß" in t)
    docs = spark.createDataFrame([(text,), ("an insertion at the start " + text,)], "text string")
    one, other = (r[0] for r in docs.select(exact_dedup.chunks_of("text")).collect())
    assert "".join(one) == text and len(one) > 5 and len(set(one) & set(other)) >= len(one) - 2


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (None, "b"), (2, "c")], "doc_id long, text string")
    got = [tuple(r)[:4] for r in exact_dedup.equal_texts(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True),
                                           (2, 2, 1, True)], key=str)
    assert exact_dedup.equal_texts(docs.where("false")).count() == 0


def test_one_text_of_each_group_stays(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, keep_id long")
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({keep for _, keep, *_ in brute_force(rows)})
