"""Customers over time: scores of what they bought, and the history of their attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salespark.functions import exact_sum, to_money
from salespark.functions.ranking import rows_below
from salespark.schemas import CUSTOMERS

#: Scores run from 1 to this.
SCORES = 5


def score_customers(fact: DataFrame) -> DataFrame:
    """Each customer's latest order date, number of order rows and spend, and a score from 1 to 5 for each.

    A score tells which fifth of all customers a value lies in, 5 being the best; equal values get equal
    scores, and a customer without a date or an amount ranks below all others. Rows without a customer
    are left out.
    """
    totals = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.max("order_date").alias("latest_order_date"), F.count("*").alias("total_orders"),
                   exact_sum("amount").alias("_value")))
    scored = totals
    for measure, score in (("latest_order_date", "recency_score"), ("total_orders", "frequency_score"),
                           ("_value", "value_score")):
        scores = rows_below(totals, measure, "_below", "_all").select(
            F.col(measure).alias("_key"), (F.floor(F.col("_below") * SCORES / F.col("_all")) + 1).cast("int").alias(score))
        scored = scored.join(scores, F.col(measure).eqNullSafe(F.col("_key")), "left").drop("_key")
    return scored.select("customer_id", "latest_order_date", "total_orders", to_money("_value").alias("lifetime_value"),
                         "recency_score", "frequency_score", "value_score")


def next_versions(open_versions: DataFrame, export: DataFrame, exported_on: date | Column) -> DataFrame:
    """The versions that were open until an export and those that it opens.

    A version is one set of attributes of a customer. Those that the export no longer holds end on its date;
    those that it holds for the first time, or again, begin on it. Texts compare exactly and null equals null.
    """
    names, day = CUSTOMERS.fieldNames(), F.lit(exported_on)
    known = open_versions.select(*names, "valid_from", F.lit(False).alias("_held"))
    held = export.select(*names, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("_held"))
    return (known.unionByName(held).groupBy(*names)
            .agg(F.min("valid_from").alias("valid_from"), F.max("_held").alias("_held"))
            .select(*names, F.coalesce("valid_from", day).alias("valid_from"),
                    F.when(~F.col("_held"), day).alias("valid_to")))


# Reference SQL (DuckDB).
CUSTOMER_SCORES_SQL = """
WITH c AS (
  SELECT customer_id, max(order_date) AS latest_order_date, count(*) AS total_orders, sum(amount) AS spent
  FROM sales_fact WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, latest_order_date, total_orders, CAST(spent AS DOUBLE) AS lifetime_value,
       1 + 5 * (rank() OVER (ORDER BY latest_order_date NULLS FIRST) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spent NULLS FIRST) - 1) // count(*) OVER () AS value_score
FROM c"""
