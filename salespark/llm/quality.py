"""Text quality from overlapping heuristic labellers.

Simple measures of a text (symbols, capitals, repeated words, separators, line and word lengths) drive
labellers that each vote good, poor or nothing. Expectation maximisation estimates how accurate each
one is, and the posterior labels of a bounded sample train a linear scorer on hashed value ranges of
all measures, which then judges every whole text.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespark.llm.corpus import by_steps, map_texts, table, text_rows
from salespark.llm.weak_labels import LabelModel, fit_linear

SIZE, SAMPLE_ROWS = 1 << 12, 10_000
_UPPER, _LOWER = np.zeros(256, bool), np.zeros(256, bool)
_UPPER[65:91], _LOWER[97:123] = True, True
_LOWER[128:] = True  # bytes of letters beyond ASCII
#: Symbols that running text seldom has; ordinary punctuation is not among them.
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#$%&*+/<=>@\\^_`{|}~", np.uint8))
MEASURES = ("symbols", "capitals", "repeats", "variety", "lone_symbols", "exclamations",
            "word_length", "stops", "known_short", "words")


def measure(text: str) -> tuple[float, ...]:
    """The text's measures, in the order of :data:`MEASURES`."""
    words = text.split()
    n = max(1, len(words))
    bytes_ = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    letters = max(1, bytes_[_UPPER].sum() + bytes_[_LOWER].sum())
    return (bytes_[_SYMBOL].sum() / n, bytes_[_UPPER].sum() / letters,
            sum(map(str.__eq__, words, words[1:])) / n, len(set(words)) / n ** 0.9,
            sum(map(words.count, "|-*#")) / n,
            bytes_[33] / n, len(text) / n, (bytes_[46] + bytes_[63]) / n,
            sum(map((3).__ge__, map(len, words))) / n, float(len(words)))


#: Each labeller votes poor above the first limit and good below the second.
LABELLERS = {"symbols": (0.25, 0.05), "capitals": (0.35, 0.1), "repeats": (0.2, 0.02),
             "lone_symbols": (0.15, 0.01), "exclamations": (0.25, 0.02)}


def votes_of(measures: np.ndarray) -> np.ndarray:
    """Votes of the labellers on rows of measures: 1 good, 0 poor, -1 none."""
    votes = []
    for name, (poor, good) in LABELLERS.items():
        value = measures[:, MEASURES.index(name)]
        votes.append(np.where(value > poor, 0, np.where(value < good, 1, -1)))
    length, stops, short = (measures[:, MEASURES.index(m)] for m in ("word_length", "stops", "known_short"))
    votes.append(np.where((length > 15) | (length < 2), 0, -1))
    votes.append(np.where((stops > 0.03) & (short > 0.1), 1, -1))
    votes.append(np.where(measures[:, MEASURES.index("words")] == 0, 0, -1))
    return np.stack(votes, 1)


def features_of(measures) -> np.ndarray:
    """Hashed value ranges of all measures; ranges double in width."""
    return np.array([zlib.crc32(f"{name}:{int(np.log2(value + 0.01) * 2)}".encode()) % SIZE
                     for name, value in zip(MEASURES, measures)], np.int64)


def train(docs: DataFrame, labels: DataFrame | None = None, sample_rows: int = SAMPLE_ROWS,
          text_column: str = "text"):
    """Weights and bias of the scorer.

    The sample is at most ``sample_rows`` texts, chosen by hash; with ``labels`` (doc_id, quality) it
    comes from the labelled rows, and the given labels are one more labeller.
    """
    if labels is None:
        rows = docs.select(F.col(text_column).alias("text"), F.lit(-1).alias("label"))
    else:
        chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
                  .agg(F.max("quality").cast("int").alias("label"))
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
        rows = docs.join(F.broadcast(chosen), "doc_id").select(F.col(text_column).alias("text"), "label")

    def read(batches):
        for batch in by_steps(batches):
            measures = [measure(t or "") for t in batch.column("text").to_pylist()]
            order = [zlib.crc32(repr(m).encode()) for m in measures]
            yield pa.record_batch([pa.array(measures, pa.list_(pa.float64())), batch.column("label"),
                                   pa.array(order, pa.int64())], ["measures", "label", "place"])
    found = rows.mapInArrow(read, "measures array<double>, label int, place long")
    found = found.orderBy("place").limit(sample_rows).collect()
    if not found:
        return np.zeros(SIZE), 0.0
    measures, given = np.array([r.measures for r in found]), np.array([r.label for r in found])
    votes = np.column_stack([votes_of(measures), given])
    poor = (votes[:, :-1] == 0).any(1)
    start = np.where(given >= 0, given, ~poor).astype(float)
    model = LabelModel(votes, float(np.clip(start.mean(), 0.05, 0.95)), np.clip(start, 0.05, 0.95))
    return fit_linear([features_of(m) for m in measures], model.posterior(votes), SIZE, 1e-5, 300)


def _score(texts: list[str | None], weights: np.ndarray, bias: float) -> np.ndarray:
    odds = np.array([weights[features_of(measure(t or ""))].sum() for t in texts], float)
    return 1 / (1 + np.exp(-np.clip(odds + bias, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """``quality``, the probability that a text is good, and ``keep`` (from 0.5) for every row.

    Null and empty texts hold nothing to learn from and score as texts of no words do.
    """
    texts = text_rows(docs)
    weights, bias = train(texts, labels)

    def score(batch):
        return pa.record_batch([batch.column("doc_id"), pa.array(
            _score(batch.column("text").to_pylist(), weights, bias))], ["doc_id", "quality"])
    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, score, f"doc_id {kind}, quality double").withColumn("keep", F.col("quality") >= 0.5)


def good_texts(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs``, all columns, that the scorer does not reject."""
    weights, bias = train(docs, labels)

    def keep(batches):
        for batch in by_steps(batches):
            yield batch.filter(pa.array(_score(batch.column("text").to_pylist(), weights, bias) >= 0.5))
    return docs.mapInArrow(keep, docs.schema)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
