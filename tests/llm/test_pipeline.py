"""Each stage of the corpus pipeline keeps what it should."""

import random

import corpus_pipeline


def test_stages_on_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = start = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == start.columns
        left.append(docs.count())
    assert start.count() > left[0] > left[1] == left[2] >= left[3] > 0.6 * start.count()
    encoded = corpus_pipeline.encode(spark, docs, folder)
    texts = sorted(r.text or "" for r in docs.collect())
    assert sorted(r.text for r in encoded.collect()) == texts
    assert corpus_pipeline.run(spark, folder).count() == left[3]


def test_repeated_passages_of_more_than_50_words_are_cut(spark, data_dir):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choice("abcdefgü") for _ in range(rng.randint(3, 6))) for _ in range(n))
    long, short = words(51), words(50)
    around = [(words(60), words(70)) for _ in range(4)]
    texts = [f"{a} {p} {b}" for (a, b), p in zip(around, (long, long.replace(" ", "\n"), short, short))] + [None, ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, f"{data_dir}/odd").collect()}
    assert kept == {0: " ".join(around[0]), 1: " ".join(around[1]), 2: texts[2], 3: texts[3], 4: "", 5: ""}
