"""Business metrics over the marts: month-over-month change, revenue shares, leaders,
low-revenue months and the one-row KPI summary.

Revenue stays an exact decimal until the last step; ratios and means are computed from those
exact sums. Totals are scalar subqueries (one value), never joins or unpartitioned windows over
product-sized input. The only single-partition window runs over the monthly series, whose length
is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salespark.functions import exact_sum, month_text, percent_change, share_percent, to_money
from salespark.functions.expressions import below_factor_of_mean
from salespark.functions.ranking import with_sequence
from salespark.operators import marts

ANOMALY_REASON = "Below expected range"
DEFAULT_FACTOR = 0.8


def _months(fact: DataFrame) -> DataFrame:
    """Exact monthly revenue without the null month and null revenue."""
    return (marts.monthly_revenue(fact, exact=True)
            .where(F.col("month").isNotNull() & F.col("revenue").isNotNull()))


def revenue_delta(fact: DataFrame) -> DataFrame:
    """The last two months present, compared: one row, or none with fewer than two months."""
    last_two = _months(fact).orderBy(F.col("month").desc()).limit(2)
    both = last_two.agg(
        F.min("month").alias("previous_month"),
        F.min_by("revenue", "month").alias("_prev"),
        F.max("month").alias("current_month"),
        F.max_by("revenue", "month").alias("_curr"),
        F.count(F.lit(1)).alias("_n"))
    change = F.col("_curr") - F.col("_prev")
    return both.where(F.col("_n") == 2).select(
        "previous_month", to_money("_prev").alias("previous_revenue"),
        "current_month", to_money("_curr").alias("current_revenue"),
        to_money(change).alias("absolute_change"),
        percent_change(change, F.col("_prev")).alias("percent_change"))


def monthly_revenue_change(fact: DataFrame) -> DataFrame:
    """Each month beside the previous month present, with absolute and percent change."""
    w = Window.orderBy("month")  # one row per calendar month: a bounded, small series
    series = _months(fact).select(
        "month", "revenue",
        F.lag("month").over(w).alias("previous_month"),
        F.lag("revenue").over(w).alias("_prev"))
    change = F.col("revenue") - F.col("_prev")
    return series.select(
        "month", to_money("revenue").alias("revenue"), "previous_month",
        to_money("_prev").alias("previous_revenue"),
        to_money(change).alias("absolute_change"),
        F.when(F.col("_prev").isNotNull(), percent_change(change, F.col("_prev")))
        .alias("percent_change"))


def _contribution(exact_mart: DataFrame, key: str, label: str) -> DataFrame:
    total = exact_mart.agg(F.sum("revenue")).scalar()
    return exact_mart.select(
        F.col(key).alias(label), F.col("revenue").alias("_exact"),
        to_money("revenue").alias("revenue"),
        share_percent(F.col("revenue"), F.coalesce(total, F.lit(0))).alias("share"))


def product_contribution(fact: DataFrame, keep_exact: bool = False) -> DataFrame:
    """``product``, ``revenue``, ``share`` (percent of the total over non-null revenues)."""
    out = _contribution(marts.top_products(fact, exact=True), "product_name", "product")
    return out if keep_exact else out.drop("_exact")


def segment_contribution(fact: DataFrame, keep_exact: bool = False) -> DataFrame:
    """``segment``, ``revenue``, ``share``."""
    out = _contribution(marts.revenue_by_segment(fact, exact=True), "segment", "segment")
    return out if keep_exact else out.drop("_exact")


def segment_share_by_month(fact: DataFrame) -> DataFrame:
    """Each segment's revenue and share of its month's revenue (months as ``YYYY-MM``).

    The month total is a window partitioned by month over the month-by-segment aggregate, so each
    month is one small group; the null month and null revenue are left out, as in the other
    monthly metrics. A month whose total is 0 gives shares of 0.
    """
    monthly = (fact.groupBy(month_text("order_date").alias("month"), "segment")
               .agg(exact_sum("amount").alias("_exact"))
               .where(F.col("month").isNotNull() & F.col("_exact").isNotNull()))
    total = F.sum("_exact").over(Window.partitionBy("month"))
    return monthly.select("month", "segment", to_money("_exact").alias("revenue"),
                          share_percent(F.col("_exact"), total).alias("share"))


def product_leader(fact: DataFrame) -> DataFrame:
    """The product name with the highest revenue; ties go to the smaller name, null name last."""
    return (product_contribution(fact, keep_exact=True)
            .orderBy(F.col("_exact").desc_nulls_last(), F.col("product").asc_nulls_last())
            .limit(1).drop("_exact"))


def segment_leader(fact: DataFrame) -> DataFrame:
    """The segment with the largest share; ties go to the smaller text, null last."""
    return (segment_contribution(fact)
            .orderBy(F.col("share").desc_nulls_last(), F.col("segment").asc_nulls_last())
            .limit(1))


def sales_anomalies(fact: DataFrame, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Months whose revenue is strictly below ``factor`` times the mean monthly revenue.

    The test ``revenue * months < factor * total`` is decided in whole cents, so it is exactly
    ``revenue < factor * mean`` with no rounding; the tested month is part of the mean.
    """
    months = _months(fact)
    stats = months.agg(F.sum("revenue").alias("t"), F.count(F.lit(1)).alias("n"))
    totals = stats.select(F.struct("t", "n")).scalar()
    return (months.where(below_factor_of_mean("revenue", totals["t"], totals["n"], factor))
            .select("month", to_money("revenue").alias("revenue"),
                    F.lit(ANOMALY_REASON).alias("reason")))


def _one(df: DataFrame):
    """The single row of a 0-or-1-row result as a struct scalar (null when empty)."""
    return df.select(F.struct(*df.columns)).scalar()


def kpi_summary(fact: DataFrame, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """One row of headline numbers and a sentence stating them; gaps become 0 or ``N/A``."""
    delta = _one(revenue_delta(fact))
    product = _one(product_leader(fact))
    segment = _one(segment_leader(fact))
    base = sales_anomalies(fact, factor).agg(F.count(F.lit(1)).alias("anomaly_count"))
    zero = F.lit(0.0)
    row = base.select(
        F.coalesce(delta["previous_revenue"], zero).alias("previous_revenue"),
        F.coalesce(delta["current_revenue"], zero).alias("current_revenue"),
        F.coalesce(delta["percent_change"], zero).alias("percent_change"),
        F.coalesce(product["product"], F.lit("N/A")).alias("top_product"),
        F.coalesce(product["revenue"], zero).alias("top_product_revenue"),
        F.coalesce(product["share"], zero).alias("top_product_share"),
        F.coalesce(segment["segment"], F.lit("N/A")).alias("top_segment"),
        F.coalesce(segment["share"], zero).alias("top_segment_share"),
        "anomaly_count")
    direction = (F.when(F.col("percent_change") < 0, F.lit("decreased"))
                 .when(F.col("percent_change") > 0, F.lit("increased")).otherwise(F.lit("changed")))
    summary = F.concat(
        F.lit("Revenue "), direction, F.lit(" by "),
        F.format_number(F.abs(F.col("percent_change")), 1), F.lit("% from "),
        F.format_number(F.col("previous_revenue"), 0), F.lit(" to "),
        F.format_number(F.col("current_revenue"), 0), F.lit(" in the latest month. Top product: "),
        F.col("top_product"), F.lit(" with "), F.format_number(F.col("top_product_revenue"), 0),
        F.lit(" ("), F.format_number(F.col("top_product_share"), 1), F.lit("% of revenue). Top segment: "),
        F.col("top_segment"), F.lit(" ("), F.format_number(F.col("top_segment_share"), 1),
        F.lit("% of revenue). "), F.col("anomaly_count").cast("string"),
        F.lit(" month(s) below the expected range."))
    return row.withColumn("summary", summary)


def products_ranked(fact: DataFrame) -> DataFrame:
    """Product names by revenue, highest first, numbered 1..n; ties break by name, nulls last."""
    mart = marts.top_products(fact, exact=True).select(
        "product_name", F.col("revenue").alias("_exact"))
    ranked = with_sequence(mart, [F.col("_exact").desc_nulls_last(),
                                  F.col("product_name").asc_nulls_last()], "revenue_rank")
    return ranked.select("revenue_rank", "product_name", to_money("_exact").alias("revenue"))


def mart_reconciliation(fact: DataFrame) -> DataFrame:
    """Each published mart's exact revenue total against the fact's total.

    The fact is scanned once for all marts and once for its own total.
    """
    fact_total = fact.agg(F.sum("amount")).scalar()
    return marts.published_totals(fact).select(
        "mart", to_money("total").alias("mart_total"), to_money(fact_total).alias("fact_total"),
        F.col("total").eqNullSafe(fact_total).alias("matches"))


# Reference SQL (DuckDB) stating each metric over the exported sales fact.
_EXACT_MONTHS = """
months AS (
  SELECT strftime(order_date, '%Y-%m') AS month, sum(amount) AS revenue
  FROM sales_fact WHERE order_date IS NOT NULL GROUP BY 1
  HAVING sum(amount) IS NOT NULL)"""

LAST_TWO_MONTHS_CHANGE_SQL = f"""
WITH {_EXACT_MONTHS},
last_two AS (SELECT * FROM months ORDER BY month DESC LIMIT 2),
cur AS (SELECT * FROM last_two ORDER BY month DESC LIMIT 1),
prev AS (SELECT * FROM last_two ORDER BY month ASC LIMIT 1)
SELECT prev.month AS previous_month, CAST(prev.revenue AS DOUBLE) AS previous_revenue,
       cur.month AS current_month, CAST(cur.revenue AS DOUBLE) AS current_revenue,
       CAST(cur.revenue - prev.revenue AS DOUBLE) AS absolute_change,
       CASE WHEN prev.revenue = 0 THEN 0.0
            ELSE CAST(cur.revenue - prev.revenue AS DOUBLE) / CAST(prev.revenue AS DOUBLE) * 100 END
         AS percent_change
FROM cur, prev WHERE (SELECT count(*) FROM last_two) = 2"""

MONTH_OVER_MONTH_SQL = f"""
WITH {_EXACT_MONTHS},
paired AS (
  SELECT month, revenue, lag(month) OVER (ORDER BY month) AS previous_month,
         lag(revenue) OVER (ORDER BY month) AS prev
  FROM months)
SELECT month, CAST(revenue AS DOUBLE) AS revenue, previous_month,
       CAST(prev AS DOUBLE) AS previous_revenue, CAST(revenue - prev AS DOUBLE) AS absolute_change,
       CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0
            ELSE CAST(revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100 END AS percent_change
FROM paired"""

_SHARES = """
WITH totals AS (SELECT {key} AS {label}, sum(amount) AS revenue FROM sales_fact GROUP BY {key}),
whole AS (SELECT sum(revenue) AS total FROM totals)
SELECT {label}, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN revenue IS NULL THEN NULL
            WHEN coalesce(total, 0) = 0 THEN 0.0
            ELSE CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS share,
       revenue AS exact_revenue
FROM totals, whole"""
PRODUCT_SHARES_SQL = f"""
SELECT product, revenue, share FROM ({_SHARES.format(key='product_name', label='product')})"""
SEGMENT_SHARES_SQL = f"""
SELECT segment, revenue, share FROM ({_SHARES.format(key='segment', label='segment')})"""
TOP_PRODUCT_SQL = f"""
SELECT product, revenue, share FROM ({_SHARES.format(key='product_name', label='product')})
ORDER BY exact_revenue DESC NULLS LAST, product ASC NULLS LAST LIMIT 1"""
TOP_SEGMENT_SQL = f"""
SELECT segment, revenue, share FROM ({_SHARES.format(key='segment', label='segment')})
ORDER BY share DESC NULLS LAST, segment ASC NULLS LAST LIMIT 1"""

SEGMENT_MONTH_SHARES_SQL = """
WITH cells AS (
  SELECT strftime(order_date, '%Y-%m') AS month, segment, sum(amount) AS revenue
  FROM sales_fact WHERE order_date IS NOT NULL GROUP BY 1, 2 HAVING sum(amount) IS NOT NULL),
months AS (SELECT month, sum(revenue) AS total FROM cells GROUP BY month)
SELECT c.month, c.segment, CAST(c.revenue AS DOUBLE) AS revenue,
       CASE WHEN m.total = 0 THEN 0.0 ELSE CAST(c.revenue AS DOUBLE) / CAST(m.total AS DOUBLE) * 100 END
         AS share
FROM cells c JOIN months m ON m.month = c.month"""

LOW_REVENUE_MONTHS_SQL = f"""
WITH {_EXACT_MONTHS}
SELECT month, CAST(revenue AS DOUBLE) AS revenue, 'Below expected range' AS reason
FROM months WHERE revenue < 0.8 * (SELECT avg(revenue) FROM months)"""

PRODUCTS_BY_REVENUE_SQL = """
WITH totals AS (SELECT product_name, sum(amount) AS revenue FROM sales_fact GROUP BY product_name)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER)
         AS revenue_rank,
       product_name, CAST(revenue AS DOUBLE) AS revenue
FROM totals"""

MART_TOTALS_SQL = """
WITH fact AS (SELECT sum(amount) AS total FROM sales_fact),
marts AS (
  SELECT 'monthly_revenue' AS mart, sum(r) AS total
  FROM (SELECT sum(amount) AS r FROM sales_fact GROUP BY strftime(order_date, '%Y-%m'))
  UNION ALL SELECT 'revenue_by_segment', sum(r)
  FROM (SELECT sum(amount) AS r FROM sales_fact GROUP BY segment)
  UNION ALL SELECT 'revenue_by_segment_day', sum(r)
  FROM (SELECT sum(amount) AS r FROM sales_fact GROUP BY order_date, segment)
  UNION ALL SELECT 'top_products', sum(r)
  FROM (SELECT sum(amount) AS r FROM sales_fact GROUP BY product_name)
  UNION ALL SELECT 'top_products_day', sum(r)
  FROM (SELECT sum(amount) AS r FROM sales_fact GROUP BY order_date, product_name)
  UNION ALL SELECT 'customer_ltv', sum(r)
  FROM (SELECT sum(amount) AS r FROM sales_fact GROUP BY customer_id, customer_name, segment))
SELECT marts.mart, CAST(marts.total AS DOUBLE) AS mart_total, CAST(fact.total AS DOUBLE) AS fact_total,
       marts.total IS NOT DISTINCT FROM fact.total AS matches
FROM marts, fact"""
