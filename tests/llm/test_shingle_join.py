"""Components against comparing all pairs of shingle sets."""

import random
import re

import numpy as np
import pytest

from salespark.llm import shingle_join


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        n = min(words, len(found))
        sets.append({tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if n else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both) and part[i] != part[j]:
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    least = {p: min((r[0] for r, q in zip(rows, part) if q == p and r[0] is not None), default=None) for p in part}
    return sorted(((r[0], len(s), least[p]) for r, s, p in zip(rows, sets, part)), key=str)


def made_up_rows(seed, n=120):
    """Made-up texts: copies, chains of small edits, a shared passage, odd white space and short texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeÄ") for _ in range(3))
    texts = [" ".join(word() for _ in range(rng.randint(1, 90))) for _ in range(n)]
    passage = " ".join(word() for _ in range(40))
    for _ in range(2 * n):
        words = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = word()
        texts.append(rng.choice([" ", " ", "\n", "\t "]).join(words))
    texts += [passage + " " + " ".join(word() for _ in range(rng.randint(3, 9))) for _ in range(30)]
    texts += [None, "", " \n", "one two", "One two", "ONE  two", "one two three four", texts[0].upper()]
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [(None, texts[5]), (7, texts[9]), (3, "")]


@pytest.mark.parametrize("seed, words, percent", [(1, 4, 85), (2, 5, 80), (3, 2, 60)])
def test_equals_brute_force(spark, seed, words, percent):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, size int")
    got = shingle_join.similar_documents(docs.repartition(5), words, percent).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, words, percent)


def test_tree_finds_what_the_bound_allows():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 9, (300, shingle_join.GROUPS))
    points[150:] = np.maximum(points[:150] - (rng.random((150, shingle_join.GROUPS)) < .1), 0)
    sizes, parts = points.sum(1), np.arange(300) % 7
    alike = np.zeros((300, shingle_join.FINE_GROUPS // 64), np.uint64)
    got = {tuple(sorted(p)) for p in shingle_join.tree_pairs(points, alike, sizes, parts, 85).tolist()}
    want = {(i, j) for i in range(300) for j in range(i + 1, 300) if parts[i] != parts[j]
            and 185 * np.minimum(points[i], points[j]).sum() >= 85 * (sizes[i] + sizes[j])}
    assert got == want and want


def test_bound_is_never_below_the_overlap():
    rng = np.random.default_rng(2)
    for size in (1, 30, 400, 9000):
        for changed in (0, 0.02, 0.2, 1):
            a = rng.integers(0, 1 << 63, size, np.uint64)
            b = np.concatenate([a[int(size * changed):], rng.integers(0, 1 << 63, rng.integers(0, size), np.uint64)])
            x, y = (shingle_join.point_of(s) for s in (a, b))
            bound = shingle_join.most_shared(x, y, np.int64(len(a) + len(b)))
            assert len(np.intersect1d(a, b)) <= bound
            apart = shingle_join.least_apart(*map(shingle_join.sketch_of, (a, b)))
            assert apart <= len(np.setxor1d(a, b)) and (size < 400 or changed > 0.2 or apart > 0.7 * len(np.setxor1d(a, b)))
    a, new = rng.integers(0, 1 << 63, 400, np.uint64), rng.integers(0, 1 << 63, 80, np.uint64)
    x, y = (shingle_join.point_of(s) for s in (a, np.append(a[80:], new)))
    assert 320 <= shingle_join.most_shared(x, y, np.int64(800)) < 345


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.similar_documents(docs).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text, "a"), (1, text + " more", "b"), (8, "other words here", "c"), (8, "other words here", "d"),
            (8, text, "e"), (5, None, "f"), (5, None, "g"), (6, "", "h"), (None, "no id", "i"), (9, text.upper(), "j")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string")
    kept = shingle_join.without_near_duplicates(docs.repartition(3))
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, text + " more"), (8, "other words here"), (8, text), (5, None), (6, ""), (None, "no id")], key=str)
