"""Jobs over a folder of export tables that write into a fresh warehouse.

Each job takes ``(spark, folder)``; its warehouse is a new folder under the session's shared
folder (``spark.checkpoint.dir``), so runs never overwrite one another. The returned DataFrame is
read back from what the job stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespark import schemas
from salespark.operators import demand, fact as fact_ops, marts, quality, router, spend
from salespark.plans import refresh
from salespark.session import materialize, scratch_dir, shared_dir
from salespark.sources import tables as T
from salespark.sources import warehouse as W
from salespark.sources.warehouse import Warehouse


def fresh_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    return Warehouse(scratch_dir(spark, label))


def snapshot_customers(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    return refresh.snapshot_customers(spark, T.read_table(spark, folder, T.CUSTOMER_ROWS),
                                      warehouse or fresh_warehouse(spark))


def snapshot_products(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    return refresh.snapshot_products(spark, T.read_table(spark, folder, T.PRODUCT_ROWS),
                                     warehouse or fresh_warehouse(spark))


def _exports(spark: SparkSession, folder: str) -> dict:
    return {W.CUSTOMERS: T.read_table(spark, folder, T.CUSTOMER_ROWS),
            W.PRODUCTS: T.read_table(spark, folder, T.PRODUCT_ROWS),
            W.LANDING: T.read_table(spark, folder, T.LANDED_ORDERS).select(*schemas.LANDING_COLUMNS),
            W.SALES_FACT: T.read_table(spark, folder, T.SALES_FACT).select(*schemas.SALES_FACT_COLUMNS)}


def rebuild_sales_fact(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Full build of the fact from the exported landing table and snapshots; overwrites the
    warehouse's stored fact and returns it."""
    warehouse = warehouse or fresh_warehouse(spark)
    t = _exports(spark, folder)
    warehouse.replace(fact_ops.build_fact(t[W.LANDING], t[W.CUSTOMERS], t[W.PRODUCTS]), W.SALES_FACT)
    return warehouse.read(spark, W.SALES_FACT)


def publish_marts(spark: SparkSession, folder: str, on_failure: str = refresh.WARN) -> DataFrame:
    """Quality-gate the exported tables, then publish the six marts built from the exported fact.

    The exports carry known defects (null and repeated ids, orphans), so this entry point waives
    failures by default and reports how many tests it waived.
    """
    return refresh.publish_marts(spark, fresh_warehouse(spark), on_failure, _exports(spark, folder))


def order_line_validation(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Split raw order lines into accepted and quarantined; quarantined lines go to a side table."""
    warehouse = warehouse or fresh_warehouse(spark)
    shared_dir(spark)
    checked = quality.validate_order_lines(
        T.read_table(spark, folder, T.ORDER_FILES).select(*schemas.ORDER_LINE_COLUMNS),
        T.read_table(spark, folder, T.CUSTOMER_ROWS),
        T.read_table(spark, folder, T.PRODUCT_ROWS))
    checked = materialize(checked, "order-line-checks")
    warehouse.append(checked.where("quarantined"), W.QUARANTINE)
    return checked.select("file_name", "order_id", "problems", "quarantined")


#: Marts the JSON export may serve.
EXPORTABLE_MARTS = ("monthly_revenue", "revenue_by_segment", "revenue_by_segment_day",
                    "top_products", "top_products_day", "customer_ltv")


def mart_json(fact: DataFrame, name: str) -> DataFrame:
    """An allow-listed mart as JSON text records (nulls written as JSON null)."""
    if name not in EXPORTABLE_MARTS:
        raise ValueError(f"mart {name!r} is not exported; choose one of {', '.join(EXPORTABLE_MARTS)}")
    mart = marts.build_mart(fact, name)
    return mart.select(F.to_json(F.struct(*mart.columns), {"ignoreNullFields": "false"})
                       .alias("json_record"))


def export_mart_json(spark: SparkSession, folder: str, name: str = "monthly_revenue") -> DataFrame:
    return mart_json(T.read_table(spark, folder, T.SALES_FACT), name)


def write_mart_json(fact: DataFrame, name: str, target: str) -> None:
    """Write an allow-listed mart as JSON lines to ``target``."""
    mart_json(fact, name)  # validates the name before anything is written
    marts.build_mart(fact, name).write.mode("overwrite").option("ignoreNullFields", "false").json(target)


HELD_OUT_MODULUS = 5


def learn_question_router(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train the router on labelled questions outside the held-out ids, save it, and route the
    unlabelled and held-out questions with it.

    Held-out questions are the labelled ones whose id is divisible by five; they are scored, never
    trained on, so accuracy against the planner's choice can be measured on them.
    """
    questions = T.read_table(spark, folder, T.QUESTIONS)
    labelled = F.col("chosen_tool").isNotNull()
    held_out = (F.col("question_id") % HELD_OUT_MODULUS) == 0
    model = router.fit_router(questions.where(labelled & ~held_out))
    model.write().overwrite().save(model_path or scratch_dir(spark, "question-router"))
    return router.route(model, questions.where(F.col("chosen_tool").isNull() | held_out))


def predict_customer_spend(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Learn what customers spend in the 180 days after a date, and measure it on the latest such days.

    Under ``target`` (a new folder unless given) the job stores the trained ``model`` and the ``forecast``
    of each customer for the 180 days after the latest sale. Returns each customer's predicted and actual
    spend after the date that lies 180 days before the latest sale. Raises ValueError when no sale is old enough
    to learn from.
    """
    target = target or scratch_dir(spark, "customer-spend")
    sales = spend.dated_sales(T.read_table(spark, folder, T.SALES_FACT))
    latest = sales.agg(F.max("order_date")).first()[0]
    history = materialize(spend.customer_history(sales, F.date_sub(F.lit(latest), spend.HORIZON)), "customer-history")
    known = history.where(F.col("customer_id") % spend.HELD_OUT_MODULUS != 0)
    if known.isEmpty():
        raise ValueError(f"no customer bought anything more than {spend.HORIZON} days before the latest sale")
    model = spend.fit_spend(known)
    model.write().save(f"{target}/model")
    forecast = spend.predict_spend(model, spend.customer_history(sales, F.lit(latest)))
    forecast.select("customer_id", "predicted_spend").write.parquet(f"{target}/forecast")
    return spend.predict_spend(model, history)


def forecast_product_demand(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Learn how many units products sell in the 90 days after a date, and measure it on the latest such days.

    Under ``target`` (a new folder unless given) the job stores the trained ``model`` and the ``forecast`` of
    each product for the 90 days after the latest sale. Returns each product's forecast and actual units after
    the date that lies 90 days before the latest sale, of which the model knows nothing later. Raises ValueError
    when no sale is old enough to learn from.
    """
    target = target or scratch_dir(spark, "product-demand")
    units = materialize(demand.dated_units(T.read_table(spark, folder, T.SALES_FACT)), "daily-units")
    latest = F.lit(units.agg(F.max("order_date")).first()[0]).cast("date")
    cut = F.date_sub(latest, demand.HORIZON)
    known = materialize(demand.lessons(units, cut), "demand-lessons")
    if known.isEmpty():
        raise ValueError(f"no product sold anything more than {2 * demand.HORIZON} days before the latest sale")
    model = demand.fit_demand(known)
    model.write().save(f"{target}/model")
    forecast = demand.forecast_demand(model, demand.product_history(units, latest))
    forecast.select("product_id", "forecast_units").write.parquet(f"{target}/forecast")
    return demand.forecast_demand(model, demand.product_history(units, cut))


# Reference SQL (DuckDB): the stored dimensions equal the exports exactly.
CUSTOMER_SNAPSHOT_SQL = "SELECT customer_id, name, segment, country FROM customer_rows"
PRODUCT_SNAPSHOT_SQL = "SELECT product_id, product_name, category, price FROM product_rows"
