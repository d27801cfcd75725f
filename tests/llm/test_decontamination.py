"""Search for test items in documents, against scoring every item for every passage."""

import random

from salespark.llm import decontamination as d


def made_up(rng, n):
    return " ".join(rng.choice(["the", "of", "a"]) if rng.random() < .5 else
                    "".join(rng.choice(["ti", "on", "er", "sh", "an", "ble"]) for _ in range(3)) for _ in range(n))


def corpus():
    rng = random.Random(5)
    items = [(i, f"{made_up(rng, 15)}?\n{made_up(rng, 6)}.") for i in range(60)]
    docs = []
    for i in range(200):
        text = made_up(rng, rng.randint(1, 400))
        if i % 10 == 0:
            words = text.split(" ")
            words.insert(rng.randint(0, len(words)), items[i // 10][1].upper() if i % 20 else items[i // 10][1])
            text = " ".join(words)
        docs.append((i, text))
    return docs, items


def test_leaks_are_found_and_clean_documents_left(spark):
    docs, items = corpus()
    more = [(900, None), (901, ""), (902, items[3][1].split("\n")[0]), (None, items[4][1]), (0, docs[0][1])]
    table = spark.createDataFrame([(i, t, 0.5) for i, t in docs + more], "doc_id long, text string, score double")
    tests = spark.createDataFrame(items + [(None, None), (99, " ")], "item_id long, text string")
    want = sorted([(i, i // 10) for i in range(0, 200, 10)] + [(None, 4), (0, 0)], key=str)
    for size in (1 << 20, 1500):
        assert sorted(((r.doc_id, r.item_id) for r in
                       d.find_leaks(table, tests, shard_bytes=size).collect()), key=str) == want
    kept = d.without_leaks(table, tests)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(
        {i for i, _ in docs if i % 10} | {900, 901, 902})


def test_bounds_lose_no_item():
    docs, items = corpus()
    frequency = d.Counter(w for _, t in items for w in set(d.words_of(t)))
    index = d.ItemIndex(items, frequency, len(items), 21.0, 0.3)
    for _, text in docs[:60]:
        raw, want = text.lower().split(), set()
        for p in range(0, len(raw) // index.step + 2):
            words = [w for w in (w.strip(d._EDGES) for w in raw[max(0, p - 1) * index.step:(p + 1) * index.step]) if w]
            for i, impact in enumerate(index.impacts):
                shares = [len(s & d._sequences(words, min(3, len(part)))) / len(s) if (s := d._sequences(part)) else 1
                          for part in index.parts[i]]
                if sum(v for w, v in impact.items() if w in set(words)) >= .3 and min(shares) >= .3:
                    want.add(index.ids[i])
        assert {m[0] for m in index.search(text)} == want


def test_empty_tables(spark):
    docs, items = corpus()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert d.find_leaks(table, tests.where("false")).count() == 0
    assert d.find_leaks(table.where("false"), tests).count() == 0
    assert d.without_leaks(table, tests.where("false")).count() == len(docs)
