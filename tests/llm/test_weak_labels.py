"""The label model on votes with known accuracies, and both scorers on held-out rows."""

import numpy as np

from salespark.llm import quality, toxicity
from salespark.llm.weak_labels import LabelModel


def test_accuracies_and_correlated_copies():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.4
    vote = lambda accuracy: np.where(rng.random(4000) < accuracy, truth, ~truth).astype(int)
    weak = vote(0.6)
    votes = np.stack([vote(0.9), vote(0.85), vote(0.8), weak, weak, weak], 1)
    model = LabelModel(votes, 0.4)
    assert np.abs(model.accuracy.mean(0)[:3] - [0.9, 0.85, 0.8]).max() < 0.05
    assert model.weight[3:].max() < 0.5 and model.weight[:3].min() > 0.8
    assert ((model.posterior(votes) > 0.5) == truth).mean() > 0.9


def made_up_documents(spark, n=600):
    """Texts made up for the test: a few words mark the toxic ones."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(n):
        words = ["w%d" % v for v in rng.integers(0, 300, 40)]
        toxic = i % 6 == 0
        if toxic:
            words[5:5] = [str(rng.choice(["zorgle", "zorgling", "blarf", "krimpt"])) for _ in range(2)]
        rows.append((i, " ".join(words), int(toxic), 1))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score int")


def test_toxicity_on_held_out_rows(spark):
    docs = made_up_documents(spark)
    odd = spark.createDataFrame([(None, "blarf", 1, 1), (9000, None, 0, 1), (9001, "", None, 1)], docs.schema)
    got = toxicity.toxicity(docs.unionAll(odd), docs.unionAll(odd).select("doc_id", "toxic")).collect()
    assert len(got) == 603 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    unseen = [r for r in got if r.held_out and r.doc_id is not None]
    assert 80 < len(unseen) < 160
    assert np.mean([r.predicted == (r.doc_id % 6 == 0 and r.doc_id < 9000) for r in unseen]) > 0.97
    no_labels = toxicity.toxicity(docs, docs.select("doc_id", "toxic").where("false"))
    assert no_labels.where("predicted = 1").count() == 0
    assert toxicity.toxicity(docs.where("false"), docs.select("doc_id", "toxic")).count() == 0


def test_quality_against_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    judged = quality.score_quality(docs, labels.where("doc_id % 2 = 0")).withColumnRenamed("quality", "score")
    wrong = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").selectExpr(
        "avg(if(quality = 1 and not keep, 1, 0)) lost", "avg(if(quality = 0 and keep, 1, 0)) missed").first()
    assert wrong.lost < 0.005 and wrong.missed < 0.01


def test_quality_with_odd_and_no_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (None, "a plain text. It has two sentences.", 1), (3, "x" * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    assert quality.score_quality(docs).count() == 4
    assert quality.good_texts(docs).columns == docs.columns
    assert quality.score_quality(docs.where("false")).count() == 0


def test_shares_do_not_depend_on_the_length():
    text = "Quelle surprise ! Il y a deux raisons : a = b | et la suite. " * 3 + "Extraordinairement longues phrases. " * 9
    names = ("symbols", "capitals", "lone_symbols", "exclamations", "word_length", "stops", "known_short")
    shares = lambda t: [quality.measure(t)[quality.MEASURES.index(name)] for name in names]
    for times in (10, 40):
        assert np.allclose(shares(text * times), shares(text))
    start, end = "it is so " * 700, "extraordinarily longwinded sentences " * 700
    assert np.isclose(shares(start + end)[-1], shares(end + start)[-1])
