"""A forecast of what each customer will spend, from what the sales fact knows up to a date.

Both sides of the regression are logarithms of one plus the spend: spends differ by orders of magnitude, and
a reseller would otherwise decide the fit alone. Spend below zero (refunds) counts as none.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salespark.functions import to_money

#: Days that a forecast covers.
HORIZON = 180
#: Spans of days before the cut whose orders and spend are looked at on their own.
RECENT_DAYS = (90, 180, 365)
#: Customers whose id this divides are never trained on, so that forecasts can be measured on them.
HELD_OUT_MODULUS = 5


def dated_sales(fact: DataFrame) -> DataFrame:
    """Fact rows that tell who bought when."""
    return fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", "order_date", "amount")


def _log(amount: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(amount, F.lit(0)).cast("double"), F.lit(0.0)))


def customer_history(sales: DataFrame, cut: Column) -> DataFrame:
    """One row per customer with a sale up to the ``cut`` date: what was bought until then, and
    ``actual_spend`` in the days of the forecast after it."""
    sales = sales.withColumn("age", F.datediff(cut, "order_date"))
    past = F.col("age") >= 0
    within = lambda days: past & (F.col("age") < days)
    spans = {f"{name}_{days}": how for days in RECENT_DAYS for name, how in (
        ("spend", _log(F.sum(F.when(within(days), F.col("amount"))))), ("orders", F.log1p(F.count_if(within(days)))))}
    return sales.where(F.col("age") >= -HORIZON).groupBy("customer_id").agg(
        _log(F.sum(F.when(past, F.col("amount")))).alias("spend_all"), F.log1p(F.count_if(past)).alias("orders_all"),
        F.log1p(F.min(F.when(past, F.col("age")))).alias("days_since_last"),
        F.log1p(F.max(F.when(past, F.col("age")))).alias("days_since_first"),
        *(how.alias(name) for name, how in spans.items()),
        F.coalesce(F.sum(F.when(~past, F.col("amount"))), F.lit(0)).alias("actual_spend"),
    ).where("orders_all > 0")


def fit_spend(history: DataFrame) -> PipelineModel:
    """Fit the forecast on customers whose later spend is known."""
    inputs = [c for c in history.columns if c not in ("customer_id", "actual_spend")]
    known = history.withColumn("label", _log(F.col("actual_spend")))
    return Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"),
                            LinearRegression(regParam=0.01, predictionCol="log_spend")]).fit(known)


def predict_spend(model: PipelineModel, history: DataFrame) -> DataFrame:
    """``customer_id``, ``predicted_spend`` and ``actual_spend`` for each customer of a history."""
    return model.transform(history).select(
        "customer_id", F.greatest(F.expm1("log_spend"), F.lit(0.0)).alias("predicted_spend"),
        to_money("actual_spend").alias("actual_spend"))
