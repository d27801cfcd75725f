"""Customer and product snapshot exports delivered as headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salespark import schemas

#: Stands for an unquoted empty field while reading, so that a quoted empty text stays a text.
NO_VALUE = "\x01"


def read_snapshot_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV export into the columns of ``schema``, found by their names in the header.

    An unquoted empty field is null and a quoted one the empty text. Texts may hold commas, line breaks
    and doubled quotes. All files of an export share one header: ``enforceSchema=false`` makes Spark stop
    at a file with another one. A missing column or a value of the wrong type stops the job too.
    """
    rows = (spark.read.option("header", "true").option("enforceSchema", "false").option("mode", "FAILFAST")
            .option("multiLine", "true").option("escape", '"').option("nullValue", NO_VALUE).csv(path))
    return rows.select(*(F.col(f.name).cast(f.dataType) for f in schema))


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_snapshot_csv(spark, path, schemas.CUSTOMERS)


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_snapshot_csv(spark, path, schemas.PRODUCTS)
