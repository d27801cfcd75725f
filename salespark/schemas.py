"""Typed layouts of the tables the jobs read and write.

Money is ``decimal(18,2)`` everywhere it is stored; sums stay exact decimals and turn into
doubles only on output. Ids are text: feeds write plain digits, zero-padded digits and UUIDs.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

CUSTOMERS = StructType([
    StructField("customer_id", LongType()),
    StructField("name", StringType()),
    StructField("segment", StringType()),
    StructField("country", StringType()),
])

#: Versions of customer attributes, each with the dates of the exports that opened and ended it.
CUSTOMER_HISTORY = StructType([
    *CUSTOMERS.fields,
    StructField("valid_from", DateType()),
    StructField("valid_to", DateType()),
])

PRODUCTS = StructType([
    StructField("product_id", LongType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
    StructField("price", MONEY),
])

#: One order line as delivered, tagged with the file it came from.
ORDER_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("order_id", StringType()),
    StructField("customer_id", LongType()),
    StructField("product_id", LongType()),
    StructField("quantity", IntegerType()),
    StructField("unit_price", DoubleType()),
    StructField("amount", MONEY),
    StructField("order_date", DateType()),
    StructField("created_at", TimestampType()),
])

#: Column names an order CSV header may carry; any other name is rejected.
ORDER_CSV_COLUMNS = [f.name for f in ORDER_LINES.fields if f.name != "file_name"]

#: The landing table: conformed lines, the load time and the source file.
LANDING = StructType([
    StructField("order_id", StringType()),
    StructField("customer_id", LongType()),
    StructField("product_id", LongType()),
    StructField("unit_price", DoubleType()),
    StructField("quantity", IntegerType()),
    StructField("amount", MONEY),
    StructField("order_date", DateType()),
    StructField("created_at", TimestampType()),
    StructField("source_file", StringType()),
])

LEDGER = StructType([StructField("file_name", StringType())])

SALES_FACT = StructType([
    StructField("order_id", StringType()),
    StructField("order_date", DateType()),
    StructField("customer_id", LongType()),
    StructField("product_id", LongType()),
    StructField("quantity", IntegerType()),
    StructField("amount", MONEY),
    StructField("customer_name", StringType()),
    StructField("segment", StringType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
])

QUESTIONS = StructType([
    StructField("question_id", LongType()),
    StructField("session_id", StringType()),
    StructField("asked_at", TimestampType()),
    StructField("question", StringType()),
    StructField("chosen_tool", StringType()),
])

LOAD_AUDIT = StructType([
    StructField("file_name", StringType()),
    StructField("rows_read", LongType()),
    StructField("rows_inserted", LongType()),
    StructField("reason", StringType()),
])

SALES_FACT_COLUMNS = SALES_FACT.fieldNames()
LANDING_COLUMNS = LANDING.fieldNames()
ORDER_LINE_COLUMNS = ORDER_LINES.fieldNames()
#: The appended-row view of an ingest: landing columns without the load timestamp.
INGESTED_COLUMNS = [c for c in LANDING_COLUMNS if c != "created_at"]
