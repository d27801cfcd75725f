"""A forecast of the units each product will sell, from what the sales fact knows up to a date.

The regression works on logarithms of one plus the units, so that best sellers do not decide it alone.
It learns from several earlier dates, each with the days after it, so that no season decides it alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days that a forecast covers.
HORIZON = 90
#: Earlier dates to learn from lie this many horizons before the date of the forecast.
LESSONS = (1, 2, 3, 4)
#: Spans of days before a date, from and to, whose units are looked at on their own.
SPANS = ((0, 30), (0, 90), (90, 180), (0, 365), (275, 365))


def dated_units(fact: DataFrame) -> DataFrame:
    """Units sold per product and day."""
    return (fact.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("product_id", "order_date").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))


def _log(units: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(units, F.lit(0)), F.lit(0)))


def product_history(units: DataFrame, cut: Column) -> DataFrame:
    """One row per product with a sale up to the ``cut`` date: what it sold until then, and ``actual_units``
    in the days of a forecast after it."""
    aged = units.withColumn("age", F.datediff(cut, "order_date")).where(F.col("age") >= -HORIZON)
    span = lambda a, b: F.sum(F.when((F.col("age") >= a) & (F.col("age") < b), F.col("units")))
    past = F.col("age") >= 0
    age = lambda how: F.log1p(how(F.when(past, F.col("age"))))
    return aged.groupBy("product_id").agg(
        *(_log(span(a, b)).alias(f"units_{a}_{b}") for a, b in SPANS),
        _log(F.sum(F.when(past, F.col("units"))) * HORIZON / F.greatest(F.max("age") + 1, F.lit(HORIZON))).alias("usual_units"),
        age(F.min).alias("days_since_last"), age(F.max).alias("days_since_first"),
        F.count_if(past).alias("_days"), F.coalesce(F.sum(F.when(~past, F.col("units"))), F.lit(0)).alias("actual_units"),
    ).where("_days > 0").drop("_days")


def lessons(units: DataFrame, cut: Column) -> DataFrame:
    """Histories up to earlier dates whose following days all lie on or before the ``cut``."""
    known = units.where(F.col("order_date") <= cut)
    first, *rest = (product_history(known, F.date_sub(cut, n * HORIZON)) for n in LESSONS)
    for more in rest:
        first = first.unionAll(more)
    return first


def fit_demand(known: DataFrame) -> PipelineModel:
    """Fit the forecast on histories whose later sales are known."""
    inputs = [c for c in known.columns if c not in ("product_id", "actual_units")]
    return Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"),
                            LinearRegression(regParam=0.01, predictionCol="log_units")]).fit(
        known.withColumn("label", _log(F.col("actual_units"))))


def forecast_demand(model: PipelineModel, history: DataFrame) -> DataFrame:
    """``product_id``, ``forecast_units`` and ``actual_units`` for each product of a history."""
    return model.transform(history).select(
        "product_id", F.greatest(F.expm1("log_units"), F.lit(0.0)).alias("forecast_units"), "actual_units")
