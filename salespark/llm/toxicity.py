"""Toxicity scores from weak supervision.

A bounded sample of labelled documents suggests terms, whole words and word beginnings, that go with
toxic text in any language. They are dealt out to many lexicon and pattern voters; the given labels
are one more. The generative model of :mod:`weak_labels` weighs them against each other, and its
posterior labels train a hashed linear classifier, which scores every whole text.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespark.llm.corpus import by_steps, map_texts, table, text_rows
from salespark.llm.weak_labels import LabelModel, fit_linear

#: Hashed features, words in the lower half and patterns in the upper one; the sample's bound;
#: voters of each kind (lexicons, patterns).
SIZE, SAMPLE_ROWS, VOTERS = 1 << 20, 8_000, 12
_EDGES = string.punctuation + "«»“”„‘’¿¡…"


def held_out(id_column, folds: int, fold: int):
    """True for ids whose text has a CRC-32 of ``fold`` modulo ``folds``; rows without id are held
    out too, so nothing is learned from them."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(True))


def _terms(word: str) -> tuple[int, ...]:
    """Feature numbers of a word: itself, and the patterns of its first 4 and 5 letters."""
    half = SIZE // 2
    return (zlib.crc32(word.encode()) % half,
            *(half + zlib.crc32(word[:n].encode()) % half for n in (4, 5) if len(word) >= n))


def text_terms(text: str) -> np.ndarray:
    """The distinct features of a text."""
    words = {w.strip(_EDGES) for w in set(text.lower().split())} - {""}
    return np.unique(np.array([t for w in words for t in _terms(w)], np.int32))


class WordWeights(dict):
    """A word's weight under the classifier, kept for the words seen most recently."""

    def __init__(self, weights: np.ndarray, most: int = 400_000):
        self.weights, self.most = weights, most

    def __missing__(self, word: str) -> float:
        if len(self) >= self.most:
            self.clear()
        bare = word.strip(_EDGES)
        self[word] = value = float(sum(self.weights[t] for t in _terms(bare))) if bare else 0.0
        return value


def _sample(texts: DataFrame, labels: DataFrame, rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of at most ``rows`` labelled texts, chosen by the hash of their id."""
    chosen = (labels.where("doc_id is not null and label is not null")
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def read(batches):
        for batch in by_steps(batches):
            terms = [text_terms(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array(terms, pa.binary()), batch.column("label")], ["terms", "label"])
    found = (texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
             .mapInArrow(read, "terms binary, label int").toArrow())
    return ([np.frombuffer(t, np.int32) for t in found["terms"].to_pylist()],
            (found["label"].to_numpy() == 1).astype(float))


def train(texts: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS):
    """Weights and bias of the classifier, learned from ``labels`` (doc_id, label).

    Without labels of both classes nothing can be learned; every text then scores the bias.
    """
    features, y = _sample(texts, labels, sample_rows)
    if not len(y) or y.min() == y.max():
        return np.zeros(SIZE), (3.0 if len(y) and y[0] else -3.0)
    rows = np.repeat(np.arange(len(y)), [len(f) for f in features])
    flat = np.concatenate(features)
    seen, toxic = np.bincount(flat, minlength=SIZE), np.bincount(flat, y[rows], SIZE)
    # A telling term is toxic in more than half of its texts, by a margin for its small count.
    margin = (toxic - np.sqrt(toxic)) / np.maximum(seen, 1)
    telling = np.flatnonzero(margin > max(0.5, y.mean()))
    telling = telling[np.lexsort((telling, -toxic[telling]))]
    group = np.full(SIZE, -1)
    for part, first in ((telling[telling < SIZE // 2], 0), (telling[telling >= SIZE // 2], VOTERS)):
        group[part] = first + np.arange(len(part)) % VOTERS
    votes = np.full((len(y), 2 * VOTERS + 1), -1)
    hit = group[flat] >= 0
    votes[rows[hit], group[flat[hit]]] = 1
    votes[:, -1] = y
    votes = votes[:, (votes >= 0).any(0)]
    model = LabelModel(votes, y.mean(), np.clip(y, 0.05, 0.95), trusted=0.995)
    # Weights are never negative, so only terms that go with toxic texts can get one.
    useful = margin > y.mean()
    return fit_linear([f[useful[f]] for f in features], model.posterior(votes), SIZE, 1e-3, 300, least=0.0)


def score_texts(texts: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """``score``, the probability that a text is toxic, for every row of ``texts`` (doc_id, text)."""
    shared = texts.sparkSession.sparkContext.broadcast(
        (np.flatnonzero(weights).astype(np.int32), weights[weights != 0].astype(np.float32), bias))
    known: dict = {}

    def score(batch):
        if "words" not in known:
            at, values, _ = shared.value
            full = np.zeros(SIZE, np.float32)
            full[at] = values
            known["words"] = WordWeights(full)
        weight = known["words"].__getitem__
        odds = np.array([sum(map(weight, set(t.lower().split()))) for t in batch.column("text").to_pylist()])
        result = 1 / (1 + np.exp(-np.clip(odds + shared.value[2], -30, 30)))
        return pa.record_batch([batch.column("doc_id"), pa.array(result)], ["doc_id", "score"])
    return map_texts(texts, score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """Score every text of ``docs`` after learning from ``labels`` (doc_id, toxic) of other folds.

    Returns one row for each input row: doc_id, held_out, score and predicted (1 from a score of 0.5).
    Null and empty texts get the score of a text without any term.
    """
    texts = text_rows(docs)
    usable = labels.where(~held_out("doc_id", folds, fold)).select("doc_id", F.col("toxic").cast("int").alias("label"))
    return score_texts(texts, *train(texts, usable)).select(
        "doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents."""
    return toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
