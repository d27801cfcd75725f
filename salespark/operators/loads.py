"""Whether the loads went well: volume and faults per day, and lines billed below list price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salespark.functions import to_money
from salespark.session import materialize

#: Load days that a day's volume is compared with.
USUAL_DAYS = 7
#: Amounts below this many tenths of the list amount count as too low.
LOW_TENTHS = 8


def load_day() -> Column:
    """The UTC day on which a landing row was loaded, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp("created_at", F.current_timezone()))


def _unlisted(landing: DataFrame, key: str, listing: DataFrame) -> DataFrame:
    """Non-null ids of the landing table that a listing lacks. They are stored first, so that Spark knows
    how few they are when it joins them, and can split a frequent id otherwise."""
    return materialize(landing.where(F.col(key).isNotNull()).select(key).distinct()
                       .join(listing.select(key), key, "left_anti").withColumn(f"_no_{key}", F.lit(True)), "unlisted")


def load_health(landing: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per load day: its files and rows, and how many rows are incomplete, name an unlisted customer
    or product, or repeat an order id found on any landing row.

    ``usual_rows`` is the mean of the up to seven load days before, ``days_since_previous`` the gap to the
    last one; both are null for the first day.
    """
    rows = landing.withColumn("load_date", load_day())
    missing = F.greatest(*(F.col(c).isNull() for c in ("order_id", "customer_id", "product_id", "amount")))
    days = (rows.groupBy("load_date", "source_file").agg(F.count("*").alias("_rows"), F.count_if(missing).alias("_missing"))
            .groupBy("load_date").agg(F.count("source_file").alias("files"), F.sum("_rows").alias("rows_loaded"),
                                      F.sum("_missing").alias("incomplete_rows")))
    unmatched = (rows.select("load_date", "customer_id", "product_id")
                 .join(_unlisted(landing, "customer_id", customers), "customer_id", "left")
                 .join(_unlisted(landing, "product_id", products), "product_id", "left")
                 .where("_no_customer_id or _no_product_id")
                 .groupBy("load_date").agg(F.count("*").alias("_unmatched")))
    # An id has one row per load day before its days meet.
    repeated = (rows.where("order_id is not null").groupBy("order_id", "load_date").agg(F.count("*").alias("_times"))
                .withColumn("_ever", F.sum("_times").over(Window.partitionBy("order_id"))).where("_ever > 1")
                .groupBy("load_date").agg(F.sum("_times").alias("_repeated")))
    # From here on there is one row per calendar day.
    in_order = Window.orderBy("load_date")
    return (days.join(unmatched, "load_date", "left").join(repeated, "load_date", "left")
            .select("load_date", "files", "rows_loaded", "incomplete_rows",
                    F.coalesce("_unmatched", F.lit(0)).alias("unmatched_rows"),
                    F.coalesce("_repeated", F.lit(0)).alias("repeated_rows"),
                    F.avg("rows_loaded").over(in_order.rowsBetween(-USUAL_DAYS, -1)).alias("usual_rows"),
                    F.datediff("load_date", F.lag("load_date").over(in_order)).alias("days_since_previous")))


def underpriced_orders(landing: DataFrame, products: DataFrame) -> DataFrame:
    """Landing rows whose amount is below 80% of quantity times list price, and what each fell short by.

    Compared as exact decimals. Rows without a positive quantity, an amount or a listed price are not judged.
    """
    prices = products.where(F.col("price").isNotNull()).select("product_id", "price")
    listed = F.col("quantity").cast("decimal(10,0)") * F.col("price")
    return (landing.where("quantity > 0 and amount is not null")
            .select("order_id", "source_file", "product_id", "quantity", "amount")
            .join(prices, "product_id").withColumn("_listed", listed)
            .where(F.col("amount") * F.lit(10) < F.col("_listed") * F.lit(LOW_TENTHS))
            .select("order_id", "source_file", "product_id", "quantity", "amount",
                    to_money("_listed").alias("list_amount"), to_money(F.col("_listed") - F.col("amount")).alias("shortfall")))


# Reference SQL (DuckDB).
DAILY_LOADS_SQL = """
WITH l AS (
  SELECT CAST(created_at AS DATE) AS load_date, *, count(*) OVER (PARTITION BY order_id) AS times FROM landed_orders),
d AS (
  SELECT load_date, count(DISTINCT source_file) AS files, count(*) AS rows_loaded,
         count(*) FILTER (order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR amount IS NULL) AS incomplete_rows,
         count(*) FILTER (
           (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_rows))
           OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_rows))) AS unmatched_rows,
         count(*) FILTER (order_id IS NOT NULL AND times > 1) AS repeated_rows
  FROM l GROUP BY load_date)
SELECT *, avg(rows_loaded) OVER (ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows,
       load_date - lag(load_date) OVER (ORDER BY load_date) AS days_since_previous
FROM d"""

LINES_BELOW_LIST_PRICE_SQL = """
SELECT order_id, source_file, product_id, quantity, amount, CAST(quantity * price AS DOUBLE) AS list_amount,
       CAST(quantity * price - amount AS DOUBLE) AS shortfall
FROM landed_orders JOIN product_rows USING (product_id)
WHERE quantity > 0 AND 10 * amount < 8 * quantity * price"""
