"""The stored customer history, companions under several large buyers, and the demand forecast."""

import datetime as dt
import math
import random

import duckdb
import pytest

from salespark import schemas
from salespark.plans import refresh, table_jobs
from salespark.session import scratch_dir


def test_customer_history_over_exports(spark, warehouse):
    def load(day, *rows):
        export = spark.createDataFrame(rows, schemas.CUSTOMERS)
        return {tuple(r) for r in refresh.track_customer_history(spark, export, day, warehouse).collect()}
    one, two, three = (dt.date(2024, 1, d) for d in (1, 2, 3))
    ann, moved, bob = (1, "Ann", None, "PT"), (1, "Ann", None, "ES"), (2, "Bob", "Consumer", "PT")
    assert load(one, ann, ann, bob) == {(*ann, one, None), (*bob, one, None)}
    changed = {(*ann, one, two), (*moved, two, None), (*bob, one, None)}
    assert load(two, moved, bob) == changed
    assert load(two, moved, bob) == changed
    assert load(three, ann) == {(*ann, one, two), (*moved, two, three), (*bob, one, three), (*ann, three, None)}
    with pytest.raises(ValueError, match="already reaches"):
        load(one, ann)
    assert load(three) == {(*ann, one, two), (*moved, two, three), (*bob, one, three), (*ann, three, three)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_demand_forecast_beats_repeating_the_last_period(spark, data_dir, folder):
    target = scratch_dir(spark, "test-demand")
    rows = table_jobs.forecast_product_demand(spark, f"{data_dir}/{folder}", target).collect()
    want = duckdb.connect().execute(f"""
        WITH s AS (SELECT * FROM read_parquet('{data_dir}/{folder}/sales_fact.parquet')
                   WHERE product_id IS NOT NULL AND order_date IS NOT NULL),
        c AS (SELECT max(order_date) - 90 AS cut FROM s)
        SELECT product_id, coalesce(sum(quantity) FILTER (order_date > cut), 0),
               coalesce(sum(quantity) FILTER (order_date <= cut AND order_date > cut - 90), 0)
        FROM s, c GROUP BY product_id HAVING min(order_date) <= min(cut)""").fetchall()
    assert {r.product_id: r.actual_units for r in rows} == {p: after for p, after, _ in want}
    log = lambda x: math.log1p(max(0, x))
    last = {p: before for p, _, before in want}
    error = sum((log(r.forecast_units) - log(r.actual_units)) ** 2 for r in rows)
    repeated = sum((log(last[r.product_id]) - log(r.actual_units)) ** 2 for r in rows)
    assert all(r.forecast_units >= 0 for r in rows) and error <= 0.85 * repeated
    assert spark.read.parquet(f"{target}/forecast").count() >= len(rows)
