"""Prepare the documents table for training: drop poor texts, keep one of each group of near copies,
cut repeated passages, drop texts that hold benchmark items, and encode what is left.

``STAGES`` names the steps; ``run`` applies them one after the other. Each step's result is written as
Parquet in the shared folder and read again by the next, so a lost executor costs one step at most.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespark.llm import bpe, decontamination, quality, shingle_join, suffix_dedup
from salespark.llm.corpus import table
from salespark.session import materialize

#: Bytes of text that pass between Spark and a Python task at a time. Spark's default of 64 MB exists several
#: times over in each running task.
BATCH_BYTES = 4 << 20


def in_small_batches(stage):
    """Run a stage, and whatever the session runs after it, with batches of :data:`BATCH_BYTES`."""
    @functools.wraps(stage)
    def run(spark, docs, sf_dir):
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, sf_dir)
    return run


@in_small_batches
def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_texts(docs, table(spark, sf_dir, "labels"))


@in_small_batches
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 on five-word shingles, keep the one with the smallest id."""
    return shingle_join.without_near_duplicates(docs)


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage of more than 50 words that starts at more than one place."""
    kept = suffix_dedup.without_repeated_passages(docs, words=51)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@in_small_batches
def drop_leaked_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark"))


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them.

    The ids are stored in between: each Python worker holds the vocabulary, and a task that encodes and decodes
    at once needs two of them.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    return bpe.decode_ids(materialize(bpe.encode_texts(docs, definition), "token-ids"), definition)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_leaked_benchmark_items),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
