"""Changes of several tables at once, and totals that follow a table. All rows are made up for the test."""

import datetime as dt
import os

import pytest

from salespark import schemas
from salespark.operators import quality
from salespark.plans import refresh
from salespark.sources import warehouse as W
from salespark.sources.warehouse import Change, ConcurrentChangeError, Warehouse
from tests.conftest import write_text

HEADER = "order_id,customer_id,product_id,quantity,amount,order_date\n"
FILES = {"a.csv": "1,1,1,1,10,2024-01-01\n2,1,1,2,20,2024-02-01\n,1,2,1,3,2024-01-05\n",
         "b.csv": "2,1,1,1,99,2024-02-01\n3,2,2,1,5,2024-02-07\n3,2,2,1,6,2024-02-07\n",
         "c.csv": "1,1,1,1,10,2024-01-01\n"}


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def _tables(spark, warehouse):
    return {t: _rows(warehouse.read(spark, t).drop("created_at")) for t in (W.LANDING, W.LOAD_AUDIT, W.LEDGER)}


def _dimensions(spark, warehouse, segment="Consumer"):
    refresh.snapshot_customers(spark, spark.createDataFrame(
        [(1, "Ann", segment, None), (2, "Bo", "Consumer", None)], schemas.CUSTOMERS), warehouse)
    refresh.snapshot_products(spark, spark.createDataFrame(
        [(1, "pen", "office", 1.0), (2, "cup", "home", 2.0)], "product_id long, product_name string, category string, price double"),
        warehouse)


def _fill(folder, names=FILES):
    for name in names:
        write_text(folder, name, HEADER + FILES[name])


def test_jobs_that_change_different_tables_do_not_disturb_each_other(spark, warehouse):
    name = lambda n: spark.createDataFrame([(n,)], schemas.LEDGER)
    one, two, three = (Change(warehouse, spark) for _ in range(3))
    one.append(name("a"), W.LEDGER)
    two.append(name("b"), W.QUARANTINE)
    three.append(name("c"), W.LEDGER)
    one._publish()
    two._publish()
    with pytest.raises(ConcurrentChangeError):
        three._publish()
    assert _rows(warehouse.read(spark, W.LEDGER)) == [("a",)]
    assert _rows(warehouse.read(spark, W.QUARANTINE, schemas.LEDGER)) == [("b",)]


def test_relationship_tests_count_a_hot_key_before_the_join(spark):
    landing = spark.range(1000).selectExpr("id % 2 * 7 AS customer_id", "id AS product_id")
    counted = quality.orphan_keys(landing, "customer_id", spark.createDataFrame([(0,)], "customer_id long"))
    assert _rows(counted) == [(7, 500)]
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftAnti") < plan.index("Aggregate")
