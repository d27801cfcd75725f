"""Remove long strings that occur more than once in a corpus, by distributed prefix doubling.

A repeated string of ``length`` bytes is found from sample positions that its own bytes select: the
smallest hash in each window of ``WINDOW`` positions. Equal strings select the same positions. Spark
sorts pairs of ranks, that of the string at a position and that of the string at its offset, which
together rank the string of twice the length. Positions whose string is unique drop out, the others
are sorted again with the next offset. Past the last offset a position stands for all strings of
``length`` bytes whose first sample it is. Where these repeat together with all that surrounds them,
nothing more is to do; at the borders of repeated text the single strings are compared.
"""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespark.llm.corpus import by_steps, table
from salespark.llm.span_hash import SPACE, Spans, window_minimum
from salespark.session import materialize

#: Positions in a sampling window, for strings of 400 bytes; shorter strings get shorter windows.
WINDOW = 200
#: Bits of the filter that keeps texts without repeats from being moved.
FILTER_BITS = 1 << 22
#: Bytes that stand for a word where repeats are counted in words.
CODE = 4
#: Bytes of text whose single strings are compared at a time; each string takes some 40 bytes in its task.
COMPARED_BYTES = 1 << 20


def sample_positions(data: np.ndarray, length: int, window: int) -> tuple[np.ndarray, ...]:
    """The sample of each string of ``length`` bytes: where, among the first ``window`` positions of the
    string, the 8-byte string with the smallest hash starts; the leftmost of equals. Returns each sample
    with the first and last start of its strings, which are neighbours."""
    eight = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))
    hashes = np.ascontiguousarray(eight).view(np.uint64)[:, 0] * np.uint64(0x9E3779B97F4A7C15)
    placed = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    at = window_minimum(placed, window)[:len(data) - length + 1].astype(np.uint32).astype(np.int64)
    low = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return at[low], low, np.append(low[1:], len(at)) - 1


def text_samples(text: bytes, length: int, window: int) -> tuple[np.ndarray, ...]:
    """Samples of one text: first and last start of the strings that a sample stands for, the ranks
    of the strings at its offsets, and that of all its strings together."""
    data = np.frombuffer(text, np.uint8)
    at, low, high = sample_positions(data, length, window)
    spans, reach = Spans(data), length - window + 1
    cuts = [0, reach // 2, reach]
    ranks = [spans(at + a, at + b) for a, b in zip(cuts, cuts[1:])]
    whole = spans(low, high + length) ^ ((at - low).astype(np.uint64) << np.uint64(20))
    return (low.astype(np.int32), high.astype(np.int32), *(r.view(np.int64) for r in (*ranks, whole)))


def _samples(texts: DataFrame, length: int, window: int) -> DataFrame:
    names = ["text_id", "low", "high", "rank", "next", "whole"]

    def run(batches):
        seen: Counter = Counter()
        for batch in by_steps(batches):
            # Two copies of a text show that all of it repeats; further ones in a task add nothing.
            ids, parts = [], []
            for text_id, text in zip(batch.column("text_id").to_pylist(), batch.column("text").to_pylist()):
                seen[text_id] += 1
                if seen[text_id] <= 2:
                    parts.append(text_samples(text, length, window))
                    ids.append(np.full(len(parts[-1][0]), text_id))
            if not parts:
                continue
            ids = np.concatenate(ids)
            yield pa.record_batch([pa.array(ids), *(pa.array(np.concatenate(c)) for c in zip(*parts))], names)
    return texts.where(F.length("text") >= length).select("text_id", "text").mapInArrow(
        run, "text_id long, low int, high int, rank long, next long, whole long")


def _same_as_neighbours(batches, columns: tuple[str, ...]):
    """For sorted rows: each batch with two arrays, whether the row before and the row after agree in
    ``columns``. One row is held back at a time, however many rows agree."""
    held, before = None, False
    for batch in itertools.chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        rows = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks()
        if not rows.num_rows:
            return
        rows = rows.to_batches()[0]
        same = np.ones(rows.num_rows - 1, bool)
        for c in columns:
            values = rows.column(c).to_numpy()
            same &= values[1:] == values[:-1]
        last = rows.num_rows - (batch is not None)
        yield rows.slice(0, last), np.append(before, same)[:last], np.append(same, False)[:last]
        held, before = rows.slice(last), bool(same[-1]) if len(same) else before


def _doubled(samples: DataFrame) -> DataFrame:
    """Rank the strings of twice the length by sorting pairs of ranks; drops unique ones."""
    def run(batches):
        for rows, before, after in _same_as_neighbours(batches, ("rank", "next")):
            kept = rows.filter(pa.array(before | after))
            rank = kept.column("rank").to_numpy() * 31 + kept.column("next").to_numpy()
            yield pa.record_batch([kept.column(c) for c in ("text_id", "low", "high", "whole")]
                                  + [pa.array(rank)], ["text_id", "low", "high", "whole", "rank"])
    return (samples.repartition("rank", "next").sortWithinPartitions("rank", "next")
            .mapInArrow(run, "text_id long, low int, high int, whole long, rank long"))


def _with_surroundings(positions: DataFrame) -> DataFrame:
    """Adds ``repeated``, whether all strings of a position occur elsewhere in the same surroundings,
    and ``first``, true for one position of each surroundings."""
    def run(batches):
        for rows, before, after in _same_as_neighbours(batches, ("rank", "whole")):
            yield pa.record_batch([*rows.columns, pa.array(before | after), pa.array(~before)],
                                  [*rows.schema.names, "repeated", "first"])
    return (positions.repartition("rank", "whole").sortWithinPartitions("rank", "whole").mapInArrow(
        run, "text_id long, low int, high int, whole long, rank long, repeated boolean, first boolean"))


def _in_any(texts: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` split into those that may occur in ``rows`` by text_id, and those that do not.

    The filter has a fixed number of bits, so what the tasks receive does not grow with the data.
    """
    bucket = F.pmod(F.xxhash64("text_id"), F.lit(FILTER_BITS)).cast("int")
    bits = np.zeros(FILTER_BITS, bool)
    for part in rows.select(bucket.alias("b")).distinct().toArrow()["b"].chunks:
        bits[part.to_numpy()] = True
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(bits))
    names, schema = texts.columns, texts.schema

    def split(wanted):
        def run(batches):
            for batch in batches:
                b = batch.column("bucket").to_numpy()
                held = (shared.value[b >> 3] >> (7 - (b & 7))) & 1 == wanted
                yield batch.select(names).filter(pa.array(held))
        return texts.withColumn("bucket", bucket).mapInArrow(run, schema)
    return split(1), split(0)


def _border_strings(texts: DataFrame, borders: DataFrame, length: int) -> DataFrame:
    """Compare the single strings of ``borders`` (text_id, rank, low, high, repeated); returns the strings
    (text_id, start, end) that occur elsewhere.

    Strings are counted by their hash before they move, so however many texts surround one passage
    differently, no task has to hold them together.
    """
    def cut(batches):
        seen: set = set()
        for batch in by_steps(batches, step_bytes=COMPARED_BYTES):
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
            for text, text_id, places in zip(*(batch.column(c).to_pylist() for c in ("text", "text_id", "places"))):
                if text_id in seen:
                    continue
                seen.add(text_id)
                spans = Spans(np.frombuffer(text, np.uint8))
                for p in places:
                    start = np.arange(p["low"], p["high"] + 1)
                    found.append((spans(start, start + length), np.full(len(start), text_id), start,
                                  np.full(len(start), p["repeated"])))
            key, text_id, start, repeated = map(np.concatenate, zip(*found))
            yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(text_id), pa.array(start.astype(np.int32)),
                                   pa.array(repeated)], ["key", "text_id", "start", "repeated"])
    places = borders.groupBy("text_id").agg(F.collect_set(F.struct("low", "high", "repeated")).alias("places"))
    strings = materialize(texts.join(places, "text_id").select("text_id", "text", "places").mapInArrow(
        cut, "key long, text_id long, start int, repeated boolean"), "border-strings")
    twice = strings.groupBy("key").count().where("count > 1").select("key")
    return (strings.where("not repeated").join(twice, "key", "left_semi")
            .select("text_id", "start", (F.col("start") + length).alias("end")))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Stretches (text_id, start, end) covered by strings of ``length`` bytes that start at more than
    one place of ``texts`` (text_id, text as bytes). Stretches of one text may overlap."""
    window = min(WINDOW, length // 2)
    positions = materialize(_with_surroundings(_doubled(_samples(texts, length, window))), "positions")
    # Copies of a text give the same positions, of which one is enough to compare.
    one = positions.where("first").select("text_id", "low", "high", "rank", "repeated")
    open_ranks = one.where("not repeated").select("rank").distinct()
    borders = materialize(one.join(open_ranks, "rank", "left_semi"), "borders")
    near = _in_any(texts.where(F.length("text") >= length), borders)[0]
    compared = _border_strings(near, borders, length)
    return positions.where("repeated").select(
        "text_id", F.col("low").alias("start"), (F.col("high") + length).alias("end")).unionAll(compared)


def _without(text: bytes, spans: list[dict]) -> tuple[bytes, list[tuple[int, int]]]:
    """A text without the given stretches, and these joined into separate ones."""
    joined: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    kept, at = [], 0
    for start, end in joined:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), [tuple(j) for j in joined]


def remove_repeats(docs: DataFrame, length: int = 400, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with ``kept`` (the bytes of the text that remain), ``n_removed``
    and ``removed`` (start and end of each removed stretch, in bytes of the UTF-8 text).

    Every byte covered by a string of ``length`` bytes that also starts anywhere else in the table goes;
    all strings are judged on the input. So of a long text that occurs twice nothing is left in either
    row. A null text is the empty one. Shorter texts stay as they are.
    """
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), data.alias("text")).withColumn("text_id", F.xxhash64("text"))
    spans = repeated_spans(rows.select("text_id", "text"), length)
    spans = materialize(spans.groupBy("text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeats")
    touched, clean = _in_any(rows, spans)
    schema = "kept binary, removed array<struct<start:int,end:int>>"

    @F.pandas_udf(schema)
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = [_without(t, [] if s is None else list(s)) for t, s in zip(text, spans)]
        return pd.DataFrame({"kept": [k for k, _ in found],
                             "removed": [[{"start": a, "end": b} for a, b in r] for _, r in found]})
    touched = touched.join(spans, "text_id", "left").select("doc", cut("text", "spans").alias("cut"))
    result = touched.select("doc", "cut.*").unionAll(clean.select(
        "doc", F.col("text").alias("kept"), F.expr("cast(array() as array<struct<start:int,end:int>>)")))
    return result.withColumn("n_removed", F.aggregate("removed", F.lit(0).cast("long"),
                                                      lambda n, s: n + s["end"] - s["start"]))


def _word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.concatenate([[False], ~SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _word_codes(text: str) -> bytes:
    """A hash of :data:`CODE` bytes for each word."""
    data = np.frombuffer(text.encode(), np.uint8)
    return (Spans(data)(*_word_edges(data)) >> np.uint64(32)).astype("<u4").tobytes()


def _without_words(text: str, spans: list[dict]) -> str:
    """A text without the words that the stretches of its codes cover, and the space after them."""
    data = text.encode()
    starts = np.append(_word_edges(np.frombuffer(data, np.uint8))[0], len(data))
    whole = [{"start": int(starts[-(-s["start"] // CODE)]), "end": int(starts[s["end"] // CODE])} for s in spans]
    return _without(data, whole)[0].decode()


def without_repeated_passages(docs: DataFrame, words: int = 51) -> DataFrame:
    """All rows and columns of ``docs``; ``text`` loses every passage of ``words`` words that starts at more
    than one place of the table, however long its words are and whatever space parts them."""
    def encode(batches):
        for batch in by_steps(batches):
            yield pa.record_batch([batch.column("text_id"), pa.array(map(_word_codes, batch.column("text").to_pylist()),
                                                                     pa.binary())], ["text_id", "text"])
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("text_id", F.xxhash64("text"))
    # Stored, as a task that encodes and goes on in Python would need a second Python worker.
    codes = materialize(rows.select("text_id", "text").mapInArrow(encode, "text_id long, text binary"), "word-codes")
    spans = repeated_spans(codes, words * CODE)
    spans = materialize(spans.groupBy("text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeats")
    touched, clean = _in_any(rows, spans)

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else _without_words(t, list(s)) for t, s in zip(text, spans)], dtype=object)
    touched = touched.join(spans, "text_id", "left").select("doc", cut("text", "spans").alias("text"))
    return touched.unionAll(clean.select("doc", "text")).select(
        *(F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size, removed bytes and digest of what remains of each document."""
    cut = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc.doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                      "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
