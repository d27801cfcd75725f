"""Export tables delivered as Parquet, one file or folder per table inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Names of the input tables a sales folder holds.
CUSTOMER_ROWS = "customer_rows"
PRODUCT_ROWS = "product_rows"
ORDER_FILES = "order_files"
LANDED_ORDERS = "landed_orders"
FILE_LEDGER = "file_ledger"
SALES_FACT = "sales_fact"
QUESTIONS = "questions"
EVENTS = "events"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one export table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))
