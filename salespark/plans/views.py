"""Staging and intermediate models published as temporary views.

The staging models and the enriched fact are not stored: they are registered as views over the
warehouse tables, so SQL users can query them while Catalyst inlines them into every plan that
uses them. Marts are read through an allow-list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespark.operators import marts, staging
from salespark.plans import reports
from salespark.sources import warehouse as W
from salespark.sources.warehouse import Warehouse

STAGING_VIEWS = ("stg_customers", "stg_products", "stg_orders", "fct_sales", "int_sales_enriched")


def publish_views(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """Register the staging views, the fact and the enriched fact; return their names."""
    fact = warehouse.read(spark, W.SALES_FACT)
    views = {
        "stg_customers": staging.stg_customers(warehouse.read(spark, W.CUSTOMERS)),
        "stg_products": staging.stg_products(warehouse.read(spark, W.PRODUCTS)),
        "stg_orders": staging.stg_orders(warehouse.read(spark, W.LANDING)),
        "fct_sales": fact,
        "int_sales_enriched": staging.sales_enriched(fact),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def publish_model_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the staging models and the enriched fact of a folder of exports as views that store no
    rows, and list each view's columns and row count."""
    models = {"stg_customers": reports.stg_customers, "stg_products": reports.stg_products,
              "stg_orders": reports.stg_orders, "int_sales_enriched": reports.sales_enriched}
    listed = []
    for name, model in models.items():
        model(spark, folder).createOrReplaceTempView(name)
        view = spark.table(name)
        listed.append(view.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("view_name"), F.array(*map(F.lit, view.columns)).alias("column_names"), "row_count"))
    return reduce(DataFrame.unionAll, listed)


def read_published_mart(spark: SparkSession, warehouse: Warehouse, name: str) -> DataFrame:
    """A published mart by name; names outside the six published marts are refused."""
    if name not in marts.PUBLISHED_MARTS:
        raise ValueError(f"mart {name!r} is not published; choose one of {', '.join(marts.PUBLISHED_MARTS)}")
    return warehouse.read_mart(spark, name)
