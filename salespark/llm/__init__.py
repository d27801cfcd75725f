"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and, at its end, the ``(spark, folder)`` report that
applies it to a folder of Parquet tables (``documents``, ``conversations``, ``embeddings``,
``benchmark``, ``labels``).
"""
