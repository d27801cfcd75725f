"""The nightly refresh and its steps over a warehouse: snapshots, the sales fact, quality
gating and mart publication."""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespark import schemas
from salespark.functions import month_text
from salespark.operators import customers as customer_ops, fact as fact_ops, keys, marts, quality, staging
from salespark.plans.ingest import ingest_folder
from salespark.sources import warehouse as W
from salespark.sources.order_csv import many_files_per_task, names_and_paths, order_files, read_order_files
from salespark.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

RAISE = "raise"
WARN = "warn"
#: The fact is stored in one folder per month of the order date.
FACT_PART = "order_month"
#: Exact totals behind the published marts, which later fact rows are added to.
MART_TOTALS = "mart_totals"


class QualityGateError(RuntimeError):
    """Raised when declared tests fail and publication was not waived."""


def _customers(rows: DataFrame) -> DataFrame:
    return rows.select(*schemas.CUSTOMERS.fieldNames())


def _products(rows: DataFrame) -> DataFrame:
    return rows.select("product_id", "product_name", "category", F.col("price").cast(schemas.MONEY).alias("price"))


def snapshot_customers(spark: SparkSession, customer_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the customer dimension whole with the latest export; return the stored table."""
    warehouse.replace(_customers(customer_rows), W.CUSTOMERS)
    return warehouse.read(spark, W.CUSTOMERS)


def track_customer_history(spark: SparkSession, customer_rows: DataFrame, exported_on: date,
                           warehouse: Warehouse) -> DataFrame:
    """Bring the stored history of customer attributes up to an export; return the whole history.

    Loading an export again changes nothing. One that is older than the history raises ValueError. Versions
    that have ended keep their files; only open ones are written again.
    """
    with warehouse.change(spark) as change:
        folders = change.folders(W.CUSTOMER_HISTORY)
        ended = [f for f in folders if f.endswith("/ended=true")]
        latest = change.read(W.CUSTOMER_HISTORY).agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
        if latest and exported_on < latest:
            raise ValueError(f"the history already reaches {latest}, beyond an export of {exported_on}")
        versions = customer_ops.next_versions(
            change.read(W.CUSTOMER_HISTORY, folders=[f for f in folders if f not in ended]), customer_rows, exported_on)
        change.replace(versions.withColumn("ended", F.col("valid_to").isNotNull()), W.CUSTOMER_HISTORY, "ended", keep=ended)
    return warehouse.read(spark, W.CUSTOMER_HISTORY)


def snapshot_products(spark: SparkSession, product_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the product dimension whole with the latest catalogue; return the stored table."""
    warehouse.replace(_products(product_rows), W.PRODUCTS)
    return warehouse.read(spark, W.PRODUCTS)


def _dimensions(change: Change):
    return change.read(W.CUSTOMERS), change.read(W.PRODUCTS)


def _by_month(fact: DataFrame) -> DataFrame:
    """Fact rows with the month they are stored under. Spark gathers the rows of a month before they are
    written, but splits large months over tasks."""
    return fact.withColumn(FACT_PART, month_text("order_date")).hint("rebalance", F.col(FACT_PART))


def refresh_sales_fact(spark: SparkSession, warehouse: Warehouse,
                       mode: str = fact_ops.NEW_KEYS) -> DataFrame:
    """Append new landing rows to the stored fact with current attributes; return them.

    Stored rows are never revisited. By new keys, landing rows that an earlier refresh has dealt with are not
    read again, unless the landing table or the fact was replaced since.
    """
    with warehouse.change(spark) as change:
        landing, by_keys = change.read(W.LANDING), mode == fact_ops.NEW_KEYS
        if by_keys:
            unseen, _ = change.unseen(W.LANDING, W.SALES_FACT)
            landing = landing.where(F.lit(False)) if unseen is None else unseen
        rows = fact_ops.refresh_rows(landing, change.read(W.SALES_FACT), *_dimensions(change), mode)
        written = change.write(_by_month(rows), W.SALES_FACT, FACT_PART)
        change.add(written, W.SALES_FACT, W.LANDING if by_keys else None)
        return change.read(W.SALES_FACT, folders=written)


def rebuild_sales_fact(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Replace the stored fact with a full build from the landing table; return it."""
    with warehouse.change(spark) as change:
        change.replace(_by_month(fact_ops.build_fact(change.read(W.LANDING), *_dimensions(change))), W.SALES_FACT, FACT_PART)
    return warehouse.read(spark, W.SALES_FACT)


def _restate(change: Change, dropped: DataFrame, drop_nulls: bool, landed: DataFrame) -> None:
    """Replace the fact rows whose id is in ``dropped`` (and, if told, those without an id) by ``landed`` rows
    with current attributes. Only the months where a row goes or comes are written again."""
    def part(fact: DataFrame, how: str, nulls: bool) -> DataFrame:
        found = fact.where(F.col("order_id").isNotNull()).join(keys.known_ids(dropped), "order_id", how)
        rows = found.select(*schemas.SALES_FACT_COLUMNS)
        return rows.unionAll(fact.where(F.col("order_id").isNull())) if nulls else rows
    month = month_text("order_date").alias("month")
    touched = {r.month or "__HIVE_DEFAULT_PARTITION__"  # one row per calendar month
               for r in part(change.read(W.SALES_FACT), "left_semi", drop_nulls).select(month).unionAll(landed.select(month)).distinct().collect()}
    stored = change.folders(W.SALES_FACT)
    keep = [f for f in stored if f"/{FACT_PART}=" in f and f.rpartition("=")[2] not in touched]
    rest = part(change.read(W.SALES_FACT, folders=[f for f in stored if f not in keep]), "left_anti", not drop_nulls)
    fresh = fact_ops.join_attributes(landed, *_dimensions(change))
    change.replace(_by_month(rest.unionByName(fresh)), W.SALES_FACT, FACT_PART, keep)


def upsert_sales_fact(spark: SparkSession, warehouse: Warehouse, landed: DataFrame | None = None) -> DataFrame:
    """Restate the stored fact by order id from landing rows, all of them unless some are given; return the
    new fact. Rows without an id and stored rows of other ids stay as they are."""
    with warehouse.change(spark) as change:
        landed = (change.read(W.LANDING) if landed is None else landed).where(F.col("order_id").isNotNull())
        _restate(change, landed, False, landed)
    return warehouse.read(spark, W.SALES_FACT)


def withdraw_loads(spark: SparkSession, warehouse: Warehouse, since: datetime) -> DataFrame:
    """Take back all rows loaded at or after ``since``, so that corrected files can be loaded; return the new fact.

    Their files leave the ledger. Fact rows that share an order id with a withdrawn row are built again from
    the landing rows that remain; rows without an id cannot be traced to a load, so they count as one id.
    The marts are rebuilt. Nothing changes when nothing was loaded since then.
    """
    with warehouse.change(spark) as change:
        landing = change.read(W.LANDING)
        late = F.col("created_at") >= F.lit(since).cast("timestamp")
        withdrawn, remaining = landing.where(late), landing.where(~late)
        found = withdrawn.agg(F.count("*").alias("n"), F.count_if(F.col("order_id").isNull()).alias("nulls")).first()
        if found.n:
            files = withdrawn.select(F.col("source_file").alias("file_name"))
            again = remaining.where(F.col("order_id").isNotNull()).join(keys.known_ids(withdrawn), "order_id", "left_semi")
            if found.nulls:
                again = again.unionByName(remaining.where(F.col("order_id").isNull()))
            _restate(change, withdrawn, found.nulls > 0, again)
            change.replace(change.read(W.LEDGER).join(files, "file_name", "left_anti"), W.LEDGER)
            change.replace(remaining, W.LANDING)
    publish_marts(spark, warehouse, WARN)
    return warehouse.read(spark, W.SALES_FACT)


def _inputs(spark: SparkSession, warehouse: Warehouse, tables: dict | None) -> dict:
    """The stored tables a step reads, unless the caller hands them over as DataFrames."""
    stored = {name: warehouse.read(spark, name)
              for name in (W.CUSTOMERS, W.PRODUCTS, W.LANDING, W.SALES_FACT)
              if not tables or name not in tables}
    return {**stored, **(tables or {})}


def run_quality_report(spark: SparkSession, warehouse: Warehouse, tables: dict | None = None) -> DataFrame:
    """The seventeen declared tests, materialized once (17 rows)."""
    t = _inputs(spark, warehouse, tables)
    return quality.quality_report(t[W.CUSTOMERS], t[W.PRODUCTS], t[W.LANDING], t[W.SALES_FACT]).cache()


def gate(report: DataFrame, on_failure: str = RAISE) -> list:
    """Apply the quality gate: raise on failures unless ``on_failure`` is ``warn``."""
    if on_failure not in (RAISE, WARN):
        raise ValueError(f"on_failure must be {RAISE!r} or {WARN!r}")
    failed = report.where(~F.col("passed")).collect()  # at most seventeen rows
    for row in failed:
        log.warning("quality test failed: %s.%s %s (%d rows)", row["model"], row["column_name"],
                    row["check_name"], row["failures"])
    if failed and on_failure == RAISE:
        raise QualityGateError(f"{len(failed)} declared tests failed; marts were not published")
    return failed


def publish_marts(spark: SparkSession, warehouse: Warehouse, on_failure: str = RAISE,
                  tables: dict | None = None) -> DataFrame:
    """Run the quality report, then publish the six marts of the fact, all at once.

    Fact rows appended since the last time are added to the marts' totals; once stored rows were replaced,
    the totals are built anew.

    ``tables`` may hand over any of the customers, products, landing and fact tables as
    DataFrames; the others are read from the warehouse. Returns one row per mart: its name, stored
    row count and the number of failed tests waived.
    """
    failed = gate(run_quality_report(spark, warehouse, tables), on_failure)
    given = (tables or {}).get(W.SALES_FACT)
    with warehouse.change(spark) as change:
        rows, adds = (given, False) if given is not None else change.unseen(W.SALES_FACT, MART_TOTALS)
        if rows is not None:
            totals = marts.mart_totals(rows)
            if adds:
                totals = marts.added_totals(totals, change.read(MART_TOTALS))
            change.replace(totals, MART_TOTALS, sums_up=W.SALES_FACT if given is None else None)
            for name, mart in marts.published_marts(change.read(MART_TOTALS)).items():
                change.replace(mart, f"marts/{name}")
    counts = None
    for name in marts.PUBLISHED_MARTS:
        c = warehouse.read_mart(spark, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("mart"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts.withColumn("failed_tests_waived", F.lit(len(failed)))


def nightly_refresh(spark: SparkSession, customer_rows: DataFrame, product_rows: DataFrame,
                    folder: str, warehouse: Warehouse, on_failure: str = RAISE,
                    mode: str = fact_ops.NEW_KEYS) -> DataFrame:
    """The daily job: snapshots, ingest, landing profile, fact refresh, tests, marts.

    Returns one row per step with the figure it produced.
    """
    snapshot_customers(spark, customer_rows, warehouse)
    snapshot_products(spark, product_rows, warehouse)
    appended = ingest_folder(spark, folder, warehouse).count()
    profile = quality.landing_profile(warehouse.read(spark, W.LANDING)).first()
    quality.log_advisory("landing profile", profile.asDict())
    fact_rows = refresh_sales_fact(spark, warehouse, mode).count()
    published = publish_marts(spark, warehouse, on_failure).collect()
    steps = [("landing_rows_appended", appended), ("landing_rows", profile["row_count"]),
             ("landing_null_order_ids", profile["null_order_ids"]),
             ("landing_duplicated_ids", profile["duplicated_ids"]),
             ("fact_rows_appended", fact_rows)]
    steps += [(f"mart_rows:{r['mart']}", r["rows"]) for r in published]
    steps.append(("failed_tests_waived", published[0]["failed_tests_waived"] if published else 0))
    return spark.createDataFrame(steps, "step string, value bigint")


def rebuild_warehouse(spark: SparkSession, customer_rows: DataFrame, product_rows: DataFrame, folder: str,
                      warehouse: Warehouse, on_failure: str = RAISE) -> DataFrame:
    """Replace every stored table with what the raw files give, whatever was stored; return the new fact.

    Of lines with the same id those of the first file stay, as if all files had been loaded in order of
    their names. The declared tests are reported before the marts are replaced.
    """
    files = order_files(spark, folder)
    stamp = F.lit(datetime.now(timezone.utc)).cast("timestamp")
    with warehouse.change(spark) as change:
        change.replace(_customers(customer_rows), W.CUSTOMERS)
        change.replace(_products(product_rows), W.PRODUCTS)
        # The files that are read are those that the ledger will name, whatever arrives meanwhile.
        change.replace(staging.conform_orders(keys.first_file_wins(read_order_files(spark, files))).withColumn("created_at", stamp)
                       .select(*schemas.LANDING_COLUMNS), W.LANDING)
        with many_files_per_task(spark):
            change.replace(names_and_paths(files).select("file_name"), W.LEDGER)
        change.replace(_by_month(fact_ops.build_fact(change.read(W.LANDING), *_dimensions(change))), W.SALES_FACT, FACT_PART)
    publish_marts(spark, warehouse, on_failure)
    return warehouse.read(spark, W.SALES_FACT)
