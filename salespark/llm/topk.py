"""Exact top-k inner products by the threshold algorithm.

Vectors are kept in blocks. For each block and dimension the vectors are sorted by that component.
A query reads all these lists from the end that its own component favours, some entries at a time.
The values at the reading positions bound the score of every vector not yet met; once the query's
k-th best score beats that bound, the rest of the block cannot matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from salespark.llm.corpus import table
from salespark.session import materialize


def scaled_components(vectors: DataFrame, scale: int = 64, id_column: str = "vec_id",
                      vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the components as floor(scale * component).

    Leaves out vectors that are null or hold a null or non-finite component.
    """
    x = F.transform(vector_column, lambda v: v.cast("double"))
    usable = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (vectors.where(F.col(vector_column).isNotNull()).where(usable)
            .select(F.col(id_column).alias("vec_id"),
                    F.transform(x, lambda v: F.floor(v * scale)).alias("x")))


_BLOCK = "ids binary, rows binary, matrix binary, width long"


def _block(rows) -> pa.RecordBatch:
    """One row that holds many vectors: ids, row numbers and a matrix, each as bytes. Vectors shorter
    than the block's longest are filled up with zeros, which add nothing to a product."""
    x = rows.column("x").to_pylist()
    matrix = np.zeros((len(x), max(map(len, x))), np.int64)
    for i, row in enumerate(x):
        matrix[i, :len(row)] = row
    ids, numbers = (np.array(rows.column(c).to_pylist(), np.int64) for c in ("vec_id", "row"))
    return pa.record_batch([pa.array([v]) for v in (ids.tobytes(), numbers.tobytes(),
                                                    matrix.tobytes(), matrix.shape[1])],
                           ["ids", "rows", "matrix", "width"])


def _unpack(ids: bytes, rows: bytes, matrix: bytes, width: int):
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(rows, np.int64), np.frombuffer(matrix, np.int64).reshape(len(ids), width)


def _products(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Exact integer products; float arithmetic only where it cannot round."""
    if x.size and q.size and float(np.abs(x).max()) * float(np.abs(q).max()) * x.shape[1] < 2 ** 53:
        return (x.astype(float) @ q.astype(float)).astype(np.int64)
    return x @ q


def threshold_search(block, queries, k: int):
    """The k best rows of one block for each query, ties to the smaller id, without the query's own
    row. Yields query id, query row, vector ids and scores."""
    ids, rows, x = block
    query_ids, query_rows, q = queries
    width = min(x.shape[1], q.shape[1])
    x, q, n = x[:, :width], q[:, :width], len(ids)
    order = np.argsort(x, axis=0, kind="stable")
    depths = [d for d in (2 ** i for i in range(3, 63)) if d < n] + [n]
    low = np.take_along_axis(x, order[[d - 1 for d in depths]], 0)
    high = np.take_along_axis(x, order[[n - d for d in depths]], 0)
    bounds = _products(np.maximum(q, 0), high.T) + _products(np.minimum(q, 0), low.T)
    exact = x.astype(float) if abs(x).max(initial=0) < 2 ** 26 else x
    for i in range(len(q)):
        favoured = np.where(q[i] >= 0)[0], np.where(q[i] < 0)[0]
        for depth, bound in zip(depths, bounds[i]):
            if depth * width >= n:
                met = slice(None)
            else:
                seen = np.zeros(n, bool)
                seen[order[n - depth:, favoured[0]]] = True
                seen[order[:depth, favoured[1]]] = True
                met = np.flatnonzero(seen)
            scores = _products(exact[met], q[i])
            own = rows[met] != query_rows[i]
            found, scores = ids[met][own], scores[own]
            if len(scores) > k:
                kth = np.partition(scores, len(scores) - k)[len(scores) - k]
                near = scores >= kth
                found, scores = found[near], scores[near]
            best = np.lexsort((found, -scores))[:k]
            # A vector not met could equal the bound and win a tie, so the k-th must exceed it.
            if isinstance(met, slice) or len(best) == k and scores[best[-1]] > bound:
                break
        yield query_ids[i], query_rows[i], found[best], scores[best]


def top_products(vectors: DataFrame, is_query, k: int = 20, block_rows: int = 4096) -> DataFrame:
    """For each row of ``vectors`` (vec_id, x) that meets ``is_query``: the k other rows with the
    highest inner product, as query_id, rank, vec_id, score.

    Every row counts for itself: rows that repeat an id or a vector are candidates of each other.
    Rows with a null id take no part. Query blocks meet vector blocks, never rows each other, and a
    block returns at most k rows for a query.
    """
    spark = vectors.sparkSession
    rows = materialize(vectors.where("vec_id is not null")
                       .withColumn("row", F.monotonically_increasing_id()), "vectors")
    asked = rows.where(is_query)
    parts = max(1, -(-asked.count() // block_rows))

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                yield _block(batch.slice(start, block_rows))

    def pack_part(part: pa.Table) -> pa.Table:
        block = _block(part)
        return pa.table([part["part"][:1], *block.columns], ["part", *block.schema.names])

    asked = (asked.withColumn("part", F.expr(f"pmod(xxhash64(row), {parts})"))
             .groupBy("part").applyInArrow(pack_part, f"part long, {_BLOCK}"))
    blocks = rows.mapInArrow(pack, _BLOCK).withColumn(
        "part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))
    names = ("ids", "rows", "matrix", "width")
    pairs = blocks.join(asked.select("part", *(F.col(c).alias(f"query_{c}") for c in names)), "part")

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1).to_pylist()[0]
                found = list(threshold_search(_unpack(*(one[c] for c in names)),
                                              _unpack(*(one[f"query_{c}"] for c in names)), k))
                sizes = [len(f[2]) for f in found]
                yield pa.record_batch(
                    [pa.array(np.repeat([f[0] for f in found], sizes).astype(np.int64)),
                     pa.array(np.repeat([f[1] for f in found], sizes).astype(np.int64)),
                     pa.array(np.concatenate([f[2] for f in found]).astype(np.int64)),
                     pa.array(np.concatenate([f[3] for f in found]).astype(np.int64))],
                    ["query_id", "query_row", "vec_id", "score"])
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (pairs.repartition(max(spark.sparkContext.defaultParallelism, 1))
            .mapInArrow(search, "query_id long, query_row long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products for each embedding whose id is divisible by 20."""
    return top_products(scaled_components(table(spark, folder, "embeddings")), "vec_id % 20 = 0")
