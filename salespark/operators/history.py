"""How customers and reported months develop: order cohorts, restated months and the daily funnel.

Rows are first reduced to one per customer and month (or per month and load month) with map-side
partial aggregates, so a customer who places a tenth of all orders is a handful of rows before any
window sees them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salespark.functions import exact_sum, month_start, month_text, to_money
from salespark.session import materialize


def customer_first_purchase(fact: DataFrame) -> DataFrame:
    """``customer_id`` with the months (``YYYY-MM``) of its first and latest order; rows without a
    customer are left out, and a customer without any date has null months."""
    return (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_latest"))
            .select("customer_id", month_text("_first").alias("first_order_month"),
                    month_text("_latest").alias("latest_order_month")))


def _month_number(column: str) -> Column:
    return F.year(column) * 12 + F.month(column)


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed through later months.

    One row per cohort and month with orders: how many of the cohort ordered, their share of the
    cohort in percent, and what they spent. Rows without customer or date are left out.
    """
    monthly = (fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
               .groupBy("customer_id", month_start("order_date").alias("_month"))
               .agg(exact_sum("amount").alias("_revenue"))
               .withColumn("_cohort", F.min("_month").over(Window.partitionBy("customer_id"))))
    cells = monthly.groupBy("_cohort", "_month").agg(F.count("*").alias("active_customers"),
                                                     F.sum("_revenue").alias("_revenue"))
    # Every customer is active in the first month of the cohort, which therefore counts the cohort.
    in_first_month = F.when(F.col("_month") == F.col("_cohort"), F.col("active_customers"))
    cells = cells.withColumn("cohort_customers", F.max(in_first_month).over(Window.partitionBy("_cohort")))
    return cells.select(
        month_text("_cohort").alias("cohort_month"), month_text("_month").alias("order_month"),
        (_month_number("_month") - _month_number("_cohort")).alias("months_since"),
        "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers") * 100).alias("retention"),
        to_money("_revenue").alias("revenue"))


def monthly_revenue_restatements(landing: DataFrame) -> DataFrame:
    """What each load month added to each order month, and the month's revenue up to then.

    Rows without a date form a month of their own (null); amounts that are null add nothing. Load
    months are those of UTC, whatever the session's time zone.
    """
    loaded = F.to_utc_timestamp("created_at", F.current_timezone())
    added = (landing.groupBy(month_text("order_date").alias("month"), month_text(loaded).alias("load_month"))
             .agg(F.count("*").alias("added_rows"), F.coalesce(exact_sum("amount"), F.lit(0)).alias("_added")))
    so_far = (Window.partitionBy("month").orderBy(F.col("load_month").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return added.select("month", "load_month", "added_rows", to_money("_added").alias("added_revenue"),
                        to_money(F.sum("_added").over(so_far)).alias("revenue_to_date"))


def sales_funnel(events: DataFrame) -> DataFrame:
    """Per day: users who viewed, who clicked after a view, and who bought after such a click.

    Only the earliest view, and the earliest click after it, decide whether a later step counts. Both
    are stored before they are joined, so that adaptive execution can split the events of a very
    active user over several tasks.
    """
    events = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).select(
        F.to_date("ts").alias("day"), "user_id", "ts", "event_type")

    def earliest(rows: DataFrame, label: str) -> DataFrame:
        return materialize(rows.groupBy("day", "user_id").agg(F.min("ts").alias("since")), label)

    def later(event_type: str, reached: DataFrame) -> DataFrame:
        return (events.where(F.col("event_type") == event_type).join(reached, ["day", "user_id"])
                .where("ts > since").select("day", "user_id", "ts"))
    viewed = earliest(events.where("event_type = 'view'"), "first-views")
    clicked = earliest(later("click", viewed), "first-clicks")
    bought = later("purchase", clicked).select("day", "user_id").distinct()
    steps = (viewed.select("day", F.lit(1).alias("step"))
             .unionAll(clicked.select("day", F.lit(2))).unionAll(bought.select("day", F.lit(3))))
    counts = steps.groupBy("day").agg(*[F.count_if(F.col("step") == i).alias(name) for i, name in
                                        enumerate(("viewers", "clickers", "buyers"), 1)])
    return counts.withColumn("conversion", F.col("buyers") / F.col("viewers") * 100)


# Reference SQL (DuckDB) stating each result.
CUSTOMER_ORDER_MONTHS_SQL = """
SELECT customer_id, strftime(min(order_date), '%Y-%m') AS first_order_month,
       strftime(max(order_date), '%Y-%m') AS latest_order_month
FROM sales_fact WHERE customer_id IS NOT NULL GROUP BY customer_id"""

COHORTS_BY_MONTH_SQL = """
WITH dated AS (
  SELECT customer_id, date_trunc('month', order_date) AS m, amount
  FROM sales_fact WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT customer_id, min(m) AS cohort FROM dated GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM first GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, strftime(m, '%Y-%m') AS order_month,
       CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since,
       any_value(customers) AS cohort_customers, count(DISTINCT customer_id) AS active_customers,
       CAST(count(DISTINCT customer_id) AS DOUBLE) / any_value(customers) * 100 AS retention,
       CAST(sum(amount) AS DOUBLE) AS revenue
FROM dated JOIN first USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, m"""

REVENUE_BY_LOAD_MONTH_SQL = """
WITH added AS (
  SELECT strftime(order_date, '%Y-%m') AS month, strftime(created_at, '%Y-%m') AS load_month,
         count(*) AS added_rows, coalesce(sum(amount), 0) AS added
  FROM landed_orders GROUP BY 1, 2)
SELECT month, load_month, added_rows, CAST(added AS DOUBLE) AS added_revenue,
       CAST(sum(added) OVER (PARTITION BY month ORDER BY load_month NULLS LAST) AS DOUBLE) AS revenue_to_date
FROM added"""

DAILY_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT CAST(ts AS DATE) AS day, user_id, ts, event_type FROM events
           WHERE ts IS NOT NULL AND user_id IS NOT NULL),
clicks AS (SELECT c.* FROM e c WHERE c.event_type = 'click' AND EXISTS (
  SELECT 1 FROM e v WHERE v.event_type = 'view' AND v.day = c.day AND v.user_id = c.user_id AND v.ts < c.ts)),
buys AS (SELECT p.* FROM e p WHERE p.event_type = 'purchase' AND EXISTS (
  SELECT 1 FROM clicks c WHERE c.day = p.day AND c.user_id = p.user_id AND c.ts < p.ts)),
n AS (SELECT day, count(DISTINCT user_id) AS viewers FROM e WHERE event_type = 'view' GROUP BY day),
c AS (SELECT day, count(DISTINCT user_id) AS clickers FROM clicks GROUP BY day),
b AS (SELECT day, count(DISTINCT user_id) AS buyers FROM buys GROUP BY day)
SELECT day, viewers, coalesce(clickers, 0) AS clickers, coalesce(buyers, 0) AS buyers,
       CAST(coalesce(buyers, 0) AS DOUBLE) / viewers * 100 AS conversion
FROM n LEFT JOIN c USING (day) LEFT JOIN b USING (day)"""
