"""Find texts that are equal but for the case of A to Z, by the recipes of their chunks.

A text is cut where its own characters say so, which makes its recipe: the ordered list of its chunks.
All chunks of the corpus are deduplicated first, each moving once, and get identifiers: their hash, which
is verified by comparing the chunks that share it. Where different chunks do share one, the chunk itself
is the identifier. From then on only lists of identifiers are compared, however long the documents are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salespark.llm.corpus import table
from salespark.session import materialize

#: A chunk has 512 to 8,192 characters and ends after a vowel, a space and a letter from a to m; where a
#: text has no such place it is cut at the longest size.
CHUNK = r"(?s).{512,8192}?(?<=[aeiou] [a-m])|.{1,8192}"
#: Parts that the rows of one recipe are dealt to, as copies of one text may be a third of all rows.
SALTS = 256


def chunks_of(text: Column | str) -> Column:
    """The chunks of a text in order; together they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _hash(chunk: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(chunk), 64 - bits)


def shared_hashes(chunks: DataFrame, bits: int = 64) -> Column:
    """The hashes that stand for more than one of the distinct ``chunks`` (column ``chunk``), as one array.

    Of n chunks about n * n / 2 ** 65 pairs share a 64-bit hash: some dozens in 100 TB.
    """
    distinct = chunks.select(_hash(F.col("chunk"), bits).alias("hash"), "chunk").distinct()
    return distinct.groupBy("hash").count().where("count > 1").agg(F.collect_list("hash")).scalar()


def equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                hash_bits: int = 64) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the largest id among equal texts), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text with A to Z lowered, in UTF-8).

    A null text is the empty one, and all empty texts are equal. Rows that share their id and text count
    apart in the size but are kept or dropped together. A null id is smaller than any other. Only the two
    named columns are read.
    """
    upper = string.ascii_uppercase
    texts = docs.select(F.col(id_column).alias("id"), F.translate(
        F.coalesce(F.col(text_column), F.lit("")), upper, upper.lower()).alias("text"))
    shared = shared_hashes(texts.select(F.explode(chunks_of("text")).alias("chunk")), hash_bits)

    def identifier(chunk: Column) -> Column:
        key = _hash(chunk, hash_bits)
        return F.struct(key.alias("hash"), F.when(F.array_contains(F.col("shared"), key), chunk).alias("chunk"))
    rows = materialize(texts.withColumn("shared", shared).select(
        "id", F.sha2("text", 256).alias("text_sha256"), F.transform(chunks_of("text"), identifier).alias("recipe"),
        F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt")), "recipes")
    parts = rows.groupBy("recipe", "salt").agg(F.count("*").alias("n"), F.max("id").alias("keep_id"))
    groups = parts.groupBy("recipe").agg(F.sum("n").alias("group_size"), F.max("keep_id").alias("keep_id"))
    # Each part of a large group looks its group up once, and its rows look up their part.
    parts = parts.select("recipe", "salt").join(groups, "recipe")
    return rows.join(parts, ["recipe", "salt"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text stays: of equal texts the one with the largest id.

    Rows are told apart by their id. Rows without an id stay.
    """
    dropped = equal_texts(docs, id_column, text_column).where("not kept").select(F.col(id_column).alias("dropped_id"))
    return docs.join(dropped, docs[id_column] == dropped["dropped_id"], "left_anti")


def group_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays of its equal texts."""
    return equal_texts(table(spark, folder, "documents"))
