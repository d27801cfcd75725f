"""Small file-system helpers over the Hadoop API the session already uses.

They work on any file system Spark can write to (local, HDFS, object stores).
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def has_parquet_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder that holds Parquet files, or that Spark wrote without any row."""
    return any(n == "_SUCCESS" or n.endswith(".parquet") for n in list_names(spark, path))


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file, which appears with its whole text at once; False if it exists already."""
    fs, target = _fs_and_path(spark, path)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    written = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    stream = fs.create(written, False)
    stream.write(text.encode())
    stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(
            written, target, spark.sparkContext._gateway.new_array(rename, 0))
        return True
    except Py4JJavaError as error:
        fs.delete(written, False)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
