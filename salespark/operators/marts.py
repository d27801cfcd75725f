"""Aggregate marts over the sales fact.

Each mart is a hash aggregate with partial (map-side) and final phases, so a hot group such as
the best-selling product costs one partial row per task before the shuffle. Group keys keep
nulls as values of their own, so every mart's revenue adds up to the fact's total.
Revenue is summed as an exact decimal; ``exact=True`` keeps it decimal, otherwise the mart
publishes it as a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salespark.functions import exact_sum, month_start, month_text, to_money

MONTHLY_REVENUE = "monthly_revenue"
REVENUE_BY_SEGMENT = "revenue_by_segment"
REVENUE_BY_SEGMENT_DAY = "revenue_by_segment_day"
REVENUE_BY_SEGMENT_MONTH = "revenue_by_segment_month"
TOP_PRODUCTS = "top_products"
TOP_PRODUCTS_DAY = "top_products_day"
TOP_PRODUCTS_MONTH = "top_products_month"
CUSTOMER_LTV = "customer_ltv"

#: The six marts the nightly job publishes and the JSON export serves.
PUBLISHED_MARTS = (MONTHLY_REVENUE, REVENUE_BY_SEGMENT, REVENUE_BY_SEGMENT_DAY, TOP_PRODUCTS,
                   TOP_PRODUCTS_DAY, CUSTOMER_LTV)


def _revenue(exact: bool, name: str = "revenue") -> Column:
    total = exact_sum("amount")
    return (total if exact else to_money(total)).alias(name)


def _units() -> Column:
    return F.sum(F.col("quantity").cast("bigint")).alias("units_sold")


def monthly_revenue(fact: DataFrame, exact: bool = False) -> DataFrame:
    """``month`` (``YYYY-MM``), ``revenue``; months without orders are absent, no gap filling."""
    return fact.groupBy(month_text("order_date").alias("month")).agg(_revenue(exact))


def revenue_by_segment(fact: DataFrame, exact: bool = False) -> DataFrame:
    """``segment``, ``revenue``; segments are compared as stored text."""
    return fact.groupBy("segment").agg(_revenue(exact))


def revenue_by_segment_day(fact: DataFrame, exact: bool = False) -> DataFrame:
    """``order_date``, ``segment``, ``revenue``: the daily grain."""
    return fact.groupBy("order_date", "segment").agg(_revenue(exact))


def revenue_by_segment_month(fact: DataFrame, exact: bool = False) -> DataFrame:
    """``month`` (first day of the month), ``segment``, ``revenue``."""
    return fact.groupBy(month_start("order_date").alias("month"), "segment").agg(_revenue(exact))


def top_products(fact: DataFrame, exact: bool = False) -> DataFrame:
    """``product_name``, ``units_sold``, ``revenue`` for every product name (ids sharing a name merge)."""
    return fact.groupBy("product_name").agg(_units(), _revenue(exact))


def top_products_day(fact: DataFrame, exact: bool = False) -> DataFrame:
    """``order_date``, ``product_name``, ``units_sold``, ``revenue``: the daily grain."""
    return fact.groupBy("order_date", "product_name").agg(_units(), _revenue(exact))


def top_products_month(fact: DataFrame, exact: bool = False) -> DataFrame:
    """``month`` (first day of the month), ``product_name``, ``units_sold``, ``revenue``."""
    return fact.groupBy(month_start("order_date").alias("month"), "product_name").agg(
        _units(), _revenue(exact))


def customer_ltv(fact: DataFrame, exact: bool = False) -> DataFrame:
    """Past spend and fact-row count per stored (customer, name, segment) version."""
    return fact.groupBy("customer_id", "customer_name", "segment").agg(
        _revenue(exact, "lifetime_value"), F.count(F.lit(1)).alias("total_orders"))


def revenue_by_category(fact: DataFrame, exact: bool = False) -> DataFrame:
    """``category``, ``units_sold``, ``revenue`` per stored product category (null is a category)."""
    return fact.groupBy("category").agg(_units(), _revenue(exact))


def customer_ltv_by_id(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Past spend per customer id, named with the current snapshot's attributes.

    A customer listed several times takes the listing with the smallest (name, segment), nulls
    last. Both sides aggregate by ``customer_id`` first, so the join meets co-partitioned inputs.
    """
    spend = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(_revenue(False, "lifetime_value"), F.count(F.lit(1)).alias("total_orders")))
    listing = (customers.groupBy("customer_id")
               .agg(F.min(F.struct(F.col("name").isNull().alias("n0"), F.col("name").alias("n"),
                                   F.col("segment").isNull().alias("s0"),
                                   F.col("segment").alias("s"))).alias("_pick")))
    return (spend.join(listing, "customer_id", "left")
            .select("customer_id", F.col("_pick.n").alias("customer_name"),
                    F.col("_pick.s").alias("segment"), "lifetime_value", "total_orders"))


MART_BUILDERS = {
    MONTHLY_REVENUE: monthly_revenue,
    REVENUE_BY_SEGMENT: revenue_by_segment,
    REVENUE_BY_SEGMENT_DAY: revenue_by_segment_day,
    REVENUE_BY_SEGMENT_MONTH: revenue_by_segment_month,
    TOP_PRODUCTS: top_products,
    TOP_PRODUCTS_DAY: top_products_day,
    TOP_PRODUCTS_MONTH: top_products_month,
    CUSTOMER_LTV: customer_ltv,
}


#: Group keys of each published mart, for the single-scan build below.
PUBLISHED_KEYS = {
    MONTHLY_REVENUE: ["month"],
    REVENUE_BY_SEGMENT: ["segment"],
    REVENUE_BY_SEGMENT_DAY: ["order_date", "segment"],
    TOP_PRODUCTS: ["product_name"],
    TOP_PRODUCTS_DAY: ["order_date", "product_name"],
    CUSTOMER_LTV: ["customer_id", "customer_name", "segment"],
}
_ALL_KEYS = ["month", "order_date", "segment", "product_name", "customer_id", "customer_name"]


def _grouping_id(keys: list[str]) -> int:
    """Spark's grouping id of a grouping set: one bit per key left out, first key highest."""
    n = len(_ALL_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(_ALL_KEYS) if k not in keys)


#: What the stored totals of the published marts count, besides their keys.
_MEASURES = ["_revenue", "units_sold", "_rows"]


def mart_totals(fact: DataFrame) -> DataFrame:
    """The rows of all six published marts from one scan of the fact, with exact sums.

    One aggregation over grouping sets, combined map-side; ``_gid`` tells which mart a row belongs to.
    """
    base = fact.select(month_text("order_date").alias("month"), "order_date", "segment",
                       "product_name", "customer_id", "customer_name", "quantity", "amount")
    return (base.groupingSets([PUBLISHED_KEYS[m] for m in PUBLISHED_MARTS], *_ALL_KEYS)
            .agg(F.grouping_id().alias("_gid"), exact_sum("amount").cast("decimal(38,2)").alias("_revenue"), _units(),
                 F.count(F.lit(1)).alias("_rows")))


def added_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    """The totals of two parts of a fact taken together."""
    return (totals.unionByName(more).groupBy("_gid", *_ALL_KEYS)
            .agg(*(F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in _MEASURES)))


def published_marts(totals: DataFrame, exact: bool = False) -> dict[str, DataFrame]:
    """The six published marts out of their totals (see :func:`mart_totals`)."""
    revenue = F.col("_revenue") if exact else to_money("_revenue")
    out = {}
    for name in PUBLISHED_MARTS:
        keys = PUBLISHED_KEYS[name]
        part = totals.where(F.col("_gid") == _grouping_id(keys))
        if name == CUSTOMER_LTV:
            out[name] = part.select(*keys, revenue.alias("lifetime_value"), F.col("_rows").alias("total_orders"))
        elif name in (TOP_PRODUCTS, TOP_PRODUCTS_DAY):
            out[name] = part.select(*keys, "units_sold", revenue.alias("revenue"))
        else:
            out[name] = part.select(*keys, revenue.alias("revenue"))
    return out


def published_totals(fact: DataFrame) -> DataFrame:
    """``mart`` and its exact revenue ``total`` for the published marts, from one scan of the fact.

    The totals are columns of a single aggregate over all marts' rows, so a mart without rows keeps its
    line, with a null total.
    """
    totals = mart_totals(fact).agg(*[F.sum(F.when(F.col("_gid") == _grouping_id(PUBLISHED_KEYS[m]), F.col("_revenue"))).alias(m)
                            for m in PUBLISHED_MARTS])
    return totals.unpivot([], list(PUBLISHED_MARTS), "mart", "total")


def build_mart(fact: DataFrame, name: str, exact: bool = False) -> DataFrame:
    if name not in MART_BUILDERS:
        raise ValueError(f"unknown mart {name!r}")
    return MART_BUILDERS[name](fact, exact=exact)


def revenue_column(name: str) -> str:
    return "lifetime_value" if name == CUSTOMER_LTV else "revenue"


# Reference SQL (DuckDB) stating each mart over the exported sales fact.
CATEGORY_TOTALS_SQL = """
SELECT category, CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(amount) AS DOUBLE) AS revenue
FROM sales_fact GROUP BY category"""
MONTHLY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, CAST(sum(amount) AS DOUBLE) AS revenue
FROM sales_fact GROUP BY 1"""
SEGMENT_REVENUE_SQL = """
SELECT segment, CAST(sum(amount) AS DOUBLE) AS revenue FROM sales_fact GROUP BY segment"""
SEGMENT_DAILY_REVENUE_SQL = """
SELECT order_date, segment, CAST(sum(amount) AS DOUBLE) AS revenue
FROM sales_fact GROUP BY order_date, segment"""
SEGMENT_MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, segment,
       CAST(sum(amount) AS DOUBLE) AS revenue
FROM sales_fact GROUP BY 1, 2"""
PRODUCT_TOTALS_SQL = """
SELECT product_name, CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(amount) AS DOUBLE) AS revenue
FROM sales_fact GROUP BY product_name"""
PRODUCT_DAILY_TOTALS_SQL = """
SELECT order_date, product_name, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(amount) AS DOUBLE) AS revenue
FROM sales_fact GROUP BY order_date, product_name"""
PRODUCT_MONTHLY_TOTALS_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_name,
       CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(amount) AS DOUBLE) AS revenue
FROM sales_fact GROUP BY 1, 2"""
CUSTOMER_VERSION_SPEND_SQL = """
SELECT customer_id, customer_name, segment, CAST(sum(amount) AS DOUBLE) AS lifetime_value,
       count(*) AS total_orders
FROM sales_fact GROUP BY customer_id, customer_name, segment"""
CUSTOMER_SPEND_BY_ID_SQL = """
WITH spend AS (
  SELECT customer_id, CAST(sum(amount) AS DOUBLE) AS lifetime_value, count(*) AS total_orders
  FROM sales_fact WHERE customer_id IS NOT NULL GROUP BY customer_id),
listing AS (
  SELECT customer_id, name, segment,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY name ASC NULLS LAST, segment ASC NULLS LAST) AS pick
  FROM customer_rows)
SELECT s.customer_id, l.name AS customer_name, l.segment, s.lifetime_value, s.total_orders
FROM spend s LEFT JOIN listing l ON l.customer_id = s.customer_id AND l.pick = 1"""
