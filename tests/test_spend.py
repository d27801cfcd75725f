"""The spend forecast on customers it was not trained on."""

import datetime as dt
import math

import duckdb
import pytest

from salespark import schemas
from salespark.plans import table_jobs
from salespark.session import scratch_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_mean_on_held_out_customers(spark, data_dir, folder):
    target = scratch_dir(spark, "test-spend")
    rows = table_jobs.predict_customer_spend(spark, f"{data_dir}/{folder}", target).collect()
    con = duckdb.connect()
    actual = dict(con.execute(f"""
        WITH s AS (SELECT * FROM read_parquet('{data_dir}/{folder}/sales_fact.parquet')
                   WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
        c AS (SELECT max(order_date) - 180 AS cut FROM s)
        SELECT customer_id, CAST(coalesce(sum(amount) FILTER (order_date > cut), 0) AS DOUBLE)
        FROM s, c GROUP BY customer_id HAVING min(order_date) <= min(cut)""").fetchall())
    assert {r.customer_id: r.actual_spend for r in rows} == pytest.approx(actual)
    log = lambda x: math.log1p(max(0.0, x))
    trained = [log(r.actual_spend) for r in rows if r.customer_id % 5]
    mean = sum(trained) / len(trained)
    held = [r for r in rows if r.customer_id % 5 == 0]
    error = sum((log(r.predicted_spend) - log(r.actual_spend)) ** 2 for r in held)
    constant = sum((mean - log(r.actual_spend)) ** 2 for r in held)
    assert all(r.predicted_spend >= 0 for r in rows) and error <= 0.95 * constant
    assert spark.read.parquet(f"{target}/forecast").count() >= len(rows)


def test_too_few_sales_stop_the_job(spark):
    folder = scratch_dir(spark, "test-exports")
    for rows in ([], [("1", dt.date(2024, 1, 1), 1, 1, 1, None, None, None, None, None)]):
        spark.createDataFrame(rows, schemas.SALES_FACT).write.mode("overwrite").parquet(f"{folder}/sales_fact.parquet")
        with pytest.raises(ValueError, match="no customer bought"):
            table_jobs.predict_customer_spend(spark, folder)
