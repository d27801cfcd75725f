"""Snapshot exports, edited files, full rebuilds and live product totals. All rows are made up for the test."""

import os
from decimal import Decimal

import pytest

from salespark.plans import refresh
from salespark.sources import warehouse as W
from salespark.sources.snapshot_csv import read_customers_csv, read_products_csv
from tests.conftest import write_text

HEADER = "order_id,customer_id,product_id,quantity,amount,order_date\n"


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def _products(spark, *rows):
    return spark.createDataFrame(rows, "product_id long, product_name string, category string, price double")


def _customers(spark, *rows):
    return spark.createDataFrame(rows, "customer_id long, name string, segment string, country string")


def test_export_columns_are_found_by_name_and_texts_survive(spark, folder, warehouse):
    path = write_text(folder, "customers.csv", 'segment,customer_id,country,name\n'
                      '"a ""b"", c",1,,"two\nlines"\n"",2," DE ",back\\slash\n"",2," DE ",back\\slash\n')
    refresh.snapshot_customers(spark, _customers(spark, (9, "gone", None, None)), warehouse)
    stored = refresh.snapshot_customers(spark, read_customers_csv(spark, path), warehouse)
    assert _rows(stored, "customer_id", "name", "segment", "country") == [
        (1, "two\nlines", 'a "b", c', None), (2, "back\\slash", "", " DE "), (2, "back\\slash", "", " DE ")]


def test_export_prices_are_exact_and_bad_ones_stop_the_job(spark, folder):
    good = write_text(folder, "good.csv", "price,product_id,category,product_name\n12345678901234.10,1,,x\n")
    assert read_products_csv(spark, good).first()["price"] == Decimal("12345678901234.10")
    bad = write_text(folder, "bad.csv", "price,product_id,category,product_name\ncheap,1,,x\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_products_csv(spark, bad).collect()


def test_rebuild_ignores_stored_state_and_repeats(spark, folder, warehouse):
    write_text(folder, "a.csv", HEADER + "1,1,1,1,10,2024-01-01\n,1,2,1,3,2024-01-01\n")
    write_text(folder, "b.csv", HEADER + "1,1,1,1,99,2024-01-01\n2,5,1,1,20,2024-02-01\n")
    warehouse.append(spark.createDataFrame([("b.csv",), ("old.csv",)], "file_name string"), W.LEDGER)
    for _ in range(2):
        fact = refresh.rebuild_warehouse(
            spark, _customers(spark, (1, "Ann", "Consumer", None)),
            _products(spark, (1, "pen", "office", 1.0)), folder, warehouse, on_failure=refresh.WARN)
        assert _rows(fact, "order_id", "amount", "customer_name", "product_name") == [
            ("1", Decimal("10.00"), "Ann", "pen"), ("2", Decimal("20.00"), None, "pen"), (None, Decimal("3.00"), "Ann", None)]
        assert _rows(warehouse.read(spark, W.LEDGER), "file_name") == [("a.csv",), ("b.csv",)]
        assert _rows(warehouse.read_mart(spark, "monthly_revenue"), "revenue") == [(13.0,), (20.0,)]
