"""What the corpus operators share: reading tables and feeding Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that one step of a Python task holds at a time; a longer single text is one step.
STEP_BYTES = 8 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_rows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` alone, with a null text as the empty one.

    Operators start from these two columns, so further columns of the input never clash with theirs.
    """
    return docs.select(F.col(id_column).alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def by_steps(batches: Iterator[pa.RecordBatch], column: str = "text",
             step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the text in each stays near ``step_bytes``."""
    for batch in batches:
        start, held = 0, 0
        for i, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if held and held + (size or 0) > step_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def map_texts(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              column: str = "text") -> DataFrame:
    """Apply ``work`` to Arrow batches of bounded text size inside the tasks that read them."""
    def run(batches):
        for batch in by_steps(batches, column):
            yield work(batch)
    return df.mapInArrow(run, schema)
