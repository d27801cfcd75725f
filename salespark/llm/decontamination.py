"""Find test items of benchmarks inside training documents.

The test items are the indexed side: a BM25 index of their words, in blocks of items. Each overlapping
passage of every document is a query against it. As in block-max WAND, the highest contribution that
a word can make inside a block of items bounds what the block can score; only blocks whose bound
reaches the threshold are scored item by item. Words so frequent among the items that they cannot
reach the threshold together never start a search. Items above the threshold are then verified: the
passage must hold the word sequences of the item's question and of its answer.
"""

from __future__ import annotations

import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespark.llm.corpus import by_steps, table, text_rows

#: BM25's usual saturation and length parameters.
K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
_EDGES = string.punctuation + "«»“”„‘’¿¡…"
_SENTENCE_END = re.compile(r"(?<=[.!?:])\s+(?=\S)|\n+")


def words_of(text: str) -> list[str]:
    """Lower-case words without punctuation at their ends."""
    return [w for w in (w.strip(_EDGES) for w in text.lower().split()) if w]


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's last sentence is its answer, what precedes it the question; an item of one sentence
    is all question."""
    parts = [p for p in map(words_of, _SENTENCE_END.split(text)) if p]
    return ([w for p in parts[:-1] for w in p], parts[-1]) if len(parts) > 1 else (sum(parts, []), [])


def _sequences(words: list[str], n: int = 3) -> set[tuple[str, ...]]:
    n = min(n, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


class ItemIndex:
    """BM25 index of test items. An item's score counts the distinct words it shares with a passage
    and is divided by its score for its own text, so 1 means that all its words occur."""

    def __init__(self, items: list[tuple], document_frequency: dict[str, int], n_items: int,
                 mean_words: float, threshold: float):
        found = [(item_id, text, Counter(words_of(text))) for item_id, text in items]
        found = sorted((f for f in found if f[2]), key=lambda f: len(f[2]))
        self.threshold, self.ids = threshold, [f[0] for f in found]
        self.parts = [question_and_answer(f[1]) for f in found]
        self.step = max([sum(f[2].values()) for f in found], default=1)
        self.impacts: list[dict[str, float]] = []
        for _, _, counts in found:
            long = K1 * (1 - B + B * sum(counts.values()) / mean_words)
            raw = {w: np.log1p((n_items - document_frequency[w] + 0.5) / (document_frequency[w] + 0.5))
                   * c * (K1 + 1) / (c + long) for w, c in counts.items()}
            total = sum(raw.values())
            self.impacts.append({w: v / total for w, v in raw.items()})
        # The most frequent words are left out of the search's start as long as no item can get half
        # the threshold from them alone.
        common, rest = set(), np.zeros(len(found))
        holders: dict[str, list[int]] = {}
        for i, impact in enumerate(self.impacts):
            for w in impact:
                holders.setdefault(w, []).append(i)
        for w in sorted(holders, key=lambda w: (-document_frequency[w], w)):
            more = rest.copy()
            more[holders[w]] += [self.impacts[i][w] for i in holders[w]]
            if more.max() >= threshold / 2:
                break
            common.add(w)
            rest = more
        n_blocks = -(-len(found) // BLOCK_ITEMS)
        self.rest = np.array([rest[b * BLOCK_ITEMS:(b + 1) * BLOCK_ITEMS].max() for b in range(n_blocks)])
        self.term = {w: i for i, w in enumerate(w for w in holders if w not in common)}
        blocks, bounds, self.first = [], [], [0]
        for w in self.term:
            best: dict[int, float] = {}
            for i in holders[w]:
                best[i // BLOCK_ITEMS] = max(best.get(i // BLOCK_ITEMS, 0), self.impacts[i][w])
            blocks += best
            bounds += best.values()
            self.first.append(len(blocks))
        self.blocks, self.bounds, self.first = np.array(blocks), np.array(bounds), np.array(self.first)

    def search(self, text: str) -> list[tuple]:
        """(item id, score, share of the question, share of the answer) of the items in a text."""
        raw, get = text.lower().split(), self.term.get
        hits = [(i, t) for i, w in enumerate(raw) if (t := get(w.strip(_EDGES))) is not None]
        if not hits:
            return []
        at, term = np.array(hits).T
        held = self.first[term + 1] - self.first[term]
        hit = np.repeat(np.arange(len(at)), held)
        entry = np.arange(len(hit)) - np.repeat(np.cumsum(held) - held, held) + self.first[term][hit]
        # Passages are twice as long as the longest item and overlap by half: an item lies in one.
        half = at[hit] // self.step
        n_blocks, n_terms = len(self.rest), len(self.term)
        key = (np.concatenate([half, half + 1]) * n_blocks + np.tile(self.blocks[entry], 2)) * n_terms
        key, once = np.unique(key + np.tile(term[hit], 2), return_index=True)
        place, start = np.unique(key // n_terms, return_index=True)
        bound = np.add.reduceat(np.tile(self.bounds[entry], 2)[once], start)
        place = place[bound + self.rest[place % n_blocks] >= self.threshold - 1e-9]
        best: dict[int, tuple] = {}
        for passage in np.unique(place // n_blocks).tolist():
            words = [s for w in raw[max(0, passage - 1) * self.step:(passage + 1) * self.step]
                     if (s := w.strip(_EDGES))]
            present, sequences = set(words), {}
            for block in (place[place // n_blocks == passage] % n_blocks).tolist():
                for i in range(block * BLOCK_ITEMS, min(len(self.ids), (block + 1) * BLOCK_ITEMS)):
                    score = sum(v for w, v in self.impacts[i].items() if w in present)
                    if score < self.threshold:
                        continue
                    shares = []
                    for part in self.parts[i]:
                        wanted = _sequences(part)
                        n = min(3, len(part))
                        if n not in sequences:
                            sequences[n] = _sequences(words, n)
                        shares.append(len(wanted & sequences[n]) / len(wanted) if wanted else 1.0)
                    if min(shares) >= self.threshold and (i not in best or best[i][1] < score):
                        best[i] = (self.ids[i], float(score), *shares)
        return [best[i] for i in sorted(best)]


def item_indexes(items: DataFrame, threshold: float, shard_bytes: int,
                 id_column: str = "item_id", text_column: str = "text"):
    """Indexes over ``items``, each of about ``shard_bytes`` of text, so that one fits any task.

    Word frequencies and lengths come from all items. Items that are null or without words are in no
    index.
    """
    rows = items.select(F.col(id_column).alias("item_id"), F.col(text_column).alias("text")).where("text is not null")

    def count(batches):
        for batch in batches:
            sizes, words = [], []
            for text in batch.column("text").to_pylist():
                found = words_of(text)
                words.append(sorted(set(found)))
                sizes.append(len(found))
            yield pa.record_batch([pa.array(sizes, pa.int64()), pa.array(words, pa.list_(pa.string()))],
                                  ["n", "words"])
    counted = rows.mapInArrow(count, "n long, words array<string>")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_items, mean = counted.where("n > 0").agg(F.count("*"), F.avg("n")).first()
    shards = -(-size // shard_bytes)
    frequency = counted.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("items"))
    shard = F.pmod(F.xxhash64("text"), F.lit(max(1, shards)))
    for s in range(shards):
        here = [tuple(r) for r in rows.where(shard == s).collect()]
        known = items.sparkSession.createDataFrame(
            [(w,) for w in sorted({w for _, t in here for w in words_of(t)})], "word string")
        yield ItemIndex(here, {r.word: r["items"] for r in frequency.join(known, "word").collect()},
                        n_items, mean, threshold)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, shard_bytes: int = 1 << 20,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every (document, item) where a passage of the document holds the item.

    Returns doc_id, item_id, ``score`` (share of the item's BM25 weight that the passage has) and the
    shares of the question's and answer's word sequences. Documents without a match give no row;
    repeated documents and items give repeated rows; null and empty texts match nothing.
    """
    texts = text_rows(docs, id_column, text_column)
    ids, item_ids = (t.schema[c].dataType.simpleString() for t, c in
                     ((texts, "doc_id"), (items, "item_id")))
    schema = f"doc_id {ids}, item_id {item_ids}, score double, question_share double, answer_share double"
    found = texts.sparkSession.createDataFrame([], schema)
    for index in item_indexes(items, threshold, shard_bytes):
        index = texts.sparkSession.sparkContext.broadcast(index)

        def search(batches, index=index):
            for batch in by_steps(batches):
                rows = [(i, m) for i, text in enumerate(batch.column("text").to_pylist())
                        for m in index.value.search(text)]
                matches = list(zip(*(m for _, m in rows))) or [[]] * 4
                at = pa.array([i for i, _ in rows], pa.int64())
                yield pa.record_batch([batch.column("doc_id").take(at), *map(pa.array, matches)]
                                      if rows else [batch.column("doc_id")[:0], pa.array([], pa.int64()),
                                                    *[pa.array([], pa.float64())] * 3],
                                      ["doc_id", "item_id", "score", "question_share", "answer_share"])
        found = found.unionAll(texts.mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, shard_bytes: int = 1 << 20,
                  text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds none of the test items."""
    for index in item_indexes(items, threshold, shard_bytes):
        index = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches, index=index):
            for batch in by_steps(batches, text_column):
                yield batch.filter(pa.array([not t or not index.value.search(t)
                                             for t in batch.column(text_column).to_pylist()], pa.bool_()))
        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark table."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
