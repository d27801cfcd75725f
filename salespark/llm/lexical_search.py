"""Rank all documents for each of a set of texts by the words they share, BM25 in whole numbers.

Spark counts the words of the documents once and keeps those that some query holds. Each task then builds
a posting list per word for a shard of documents, with a sparse table that gives the largest impact in any
stretch of the list at once. A query starts with one interval, all documents of the shard. The summed
maxima of its words bound what a document of the interval can score. The interval with the best bound is
split at the document where a word has its largest impact: that document is scored, and the two intervals
beside it get their own bounds. Once no bound beats the k-th best document the rest is never looked at.

A first look of few steps at every shard gives each query a score that its k-th best document reaches at
least, so that the full search leaves most shards after a few intervals.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salespark.llm.corpus import by_steps, table, text_rows
from salespark.llm.words import count_words, word_table
from salespark.session import materialize

#: Words are runs of letters, digits and of anything outside ASCII.
TERMS = word_table({*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})
#: Query text that is searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20
#: Postings of a shard. A document with more makes a shard of its own.
SHARD_POSTINGS = 1 << 20
#: Intervals that are split at a time, and steps of the first look.
BREADTH, FIRST_LOOK = 32, 6


@dataclass
class Query:
    item_id: object
    terms: np.ndarray
    weights: np.ndarray
    #: The k-th best (score, doc_id) known so far.
    least: tuple[int, int] | None = None


class Shard:
    """Posting lists of some documents, in the order of their ids, with range maxima."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray,
                 n_docs: int, n_words: int):
        order = np.argsort(ids, kind="stable")
        self.ids, self.n = ids[order], len(ids)
        norm = 8 * (100 - 75 + 75 * lengths * n_docs // n_words)
        impact = 1_000_000_000 * tf // (1000 * tf + norm[doc])
        place = np.empty(self.n, np.int64)
        place[order] = np.arange(self.n)
        keys = term * self.n + place[doc]
        order = np.argsort(keys)
        self.keys, self.impact = keys[order], np.append(impact[order], 0)
        longest = int(np.bincount(term).max()) if len(term) else 1
        best = np.arange(len(keys), dtype=np.int32)
        self.levels = [best]
        for k in range(longest.bit_length() - 1):
            half = 1 << k
            left, right = best[:-half], best[half:]
            best = np.append(np.where(self.impact[left] >= self.impact[right], left, right), best[-half:])
            self.levels.append(best)
        self.levels = np.array(self.levels)

    def maxima(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the largest impact stands in each stretch of postings; an empty one points past the last."""
        size = end - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        start = np.minimum(start, len(self.keys) - 1)
        left, right = self.levels[level, start], self.levels[level, np.maximum(end - (1 << level), start)]
        best = np.where(self.impact[left] >= self.impact[right], left, right)
        return np.where(size > 0, best, len(self.keys))

    def search(self, query: Query, k: int, steps: int | None = None) -> list[tuple[int, int]]:
        """The k best (score, doc_id) of the shard that may be among the query's k best."""
        if not len(self.keys):
            return []
        first = query.terms * self.n
        start, end = np.searchsorted(self.keys, first), np.searchsorted(self.keys, first + self.n)
        held = np.flatnonzero(end > start)
        first, weights = first[held], query.weights[held]
        # Each interval: its documents from low to high, and per word its postings and their maximum.
        low, high = np.array([0]), np.array([self.n])
        start, end = start[held][None], end[held][None]
        best = self.maxima(start, end)
        bound = self.impact[best] @ weights
        # The score to reach, and the place up to which a document may do so with the same score.
        floor = (query.least[0], np.searchsorted(self.ids, query.least[1], "right")) if query.least else (0, self.n)
        score, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for step in itertools.count():
            open_ = (bound > floor[0]) | ((bound == floor[0]) & (bound > 0) & (low < floor[1]))
            if not open_.any() or step == steps:
                break
            low, high, start, end, best, bound = (x[open_] for x in (low, high, start, end, best, bound))
            breadth = max(BREADTH, len(bound) // 2)
            chosen = np.argsort(-bound, kind="stable")
            rest, chosen = chosen[breadth:], chosen[:breadth]
            strongest = (self.impact[best[chosen]] * weights).argmax(1)
            at = self.keys[best[chosen, strongest]] - first[strongest]
            middle = np.searchsorted(self.keys, first + at[:, None])
            hit = (middle < end[chosen]) & (self.keys[np.minimum(middle, len(self.keys) - 1)] == first + at[:, None])
            score = np.append(score, (self.impact[middle] * hit) @ weights)
            docs = np.append(docs, at)
            top = np.lexsort((docs, -score))[:k]
            score, docs = score[top], docs[top]
            if len(score) == k:
                floor = max(floor, (score[-1], docs[-1]), key=lambda f: (f[0], -f[1]))
            low, high = (np.concatenate(x) for x in ((low[rest], low[chosen], at + 1), (high[rest], at, high[chosen])))
            new_start = np.concatenate([start[chosen], middle + hit])
            new_end = np.concatenate([middle, end[chosen]])
            new_best = self.maxima(new_start, new_end)
            start, end, best = (np.concatenate(x) for x in ((start[rest], new_start), (end[rest], new_end), (best[rest], new_best)))
            bound = np.append(bound[rest], self.impact[new_best] @ weights)
        found = [(int(s), int(self.ids[d])) for s, d in zip(score, docs) if s > 0]
        return [f for f in found if query.least is None or (f[0], -f[1]) >= (query.least[0], -query.least[1])]


def _shards(batches, n_docs: int, n_words: int):
    """Build a shard whenever the rows read hold enough postings."""
    held, postings = [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None and batch.num_rows:
            held.append(batch)
            postings += len(batch.column("terms").flatten())
        if held and (batch is None or postings >= SHARD_POSTINGS):
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            ids, lengths = (rows.column(c).to_numpy() for c in ("doc_id", "n"))
            doc = np.repeat(np.arange(len(ids)), rows.column("terms").value_lengths().to_numpy())
            term, tf = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            yield Shard(ids, lengths, doc, term, tf, n_docs, n_words)
            held, postings = [], 0


def _indexed(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n`` (words of the text), and the numbers and counts of its words that queries hold."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        for batch in by_steps(batches):
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch.column("text").to_pylist():
                words = count_words(text, TERMS)
                held = words.keys() & shared.value.keys()
                terms += map(shared.value.__getitem__, held)
                counts += map(words.__getitem__, held)
                sizes.append(words.total())
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])
    return (texts.withColumn("text", F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>"))


def _search(index: DataFrame, queries: list[Query], k: int, n_docs: int, n_words: int, steps: int | None = None) -> DataFrame:
    """The k best documents of all shards for each query, by its number."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches):
        for shard in _shards(batches, n_docs, n_words):
            rows = [(q, doc_id, score) for q, query in enumerate(shared.value) for score, doc_id in shard.search(query, k, steps)]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3,
                                  ["query", "doc_id", "score"])
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (index.mapInArrow(run, "query long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the k documents that match each item best, if they match at all.

    Equal scores rank by ascending doc_id. Texts that are null or without words match nothing and count in no
    statistic. Each row of ``items`` and ``docs`` stands for itself, also where rows repeat. Items are searched
    for in blocks of about ``block_bytes`` of text, which is what a task and the driver hold of them. Document
    ids are whole numbers; other columns are not read.
    """
    spark = docs.sparkSession
    texts = text_rows(docs, id_column, text_column)
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    blocks = -(-items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // block_bytes)
    schema = f"query long, item_id {items.schema['item_id'].dataType.simpleString()}"
    result = spark.createDataFrame([], f"{schema.split(', ')[1]}, rank int, doc_id long, score long")
    for block in range(blocks):
        here = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        counted = [(r.item_id, count_words(bytes(r.text), TERMS)) for r in here]
        vocabulary = {w: i for i, w in enumerate(sorted(set().union(*(c for _, c in counted))))}
        index = materialize(_indexed(texts, vocabulary), "postings")
        n_docs, n_words = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        # One row per word of this block's items, however many documents there are.
        frequency = dict(index.select(F.explode("terms").alias("t")).groupBy("t").count().toArrow().to_pandas()
                         .itertuples(index=False, name=None))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in frequency.items()}
        queries = []
        for item_id, words in counted:
            held = [(vocabulary[w], weight[vocabulary[w]] * n) for w, n in words.items() if vocabulary[w] in weight]
            queries.append(Query(item_id, *(np.array(x, np.int64) for x in (zip(*held) if held else ([], [])))))
        for row in _search(index, queries, k, n_docs, n_words, FIRST_LOOK).where(F.col("rank") == k).collect():
            queries[row.query].least = (row.score, row.doc_id)
        ids = spark.createDataFrame([(q, query.item_id) for q, query in enumerate(queries)], schema)
        result = result.unionAll(_search(index, queries, k, n_docs, n_words).join(ids, "query")
                                 .select("item_id", "rank", "doc_id", "score"))
    return result


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each item of the benchmark table best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
