"""Edge cases of loading, the fact, metrics and keyword routing. All rows are made up."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from salespark import schemas
from salespark.operators import audit, marts, metrics, questions

HEADER = "order_id,customer_id,product_id,quantity,amount,order_date\n"


def _fact(spark, rows):
    """Fact rows from (order_id, order_date, customer_id, amount, segment, product_name)."""
    return spark.createDataFrame(
        [(o, d, c, 1, 1, Decimal(str(a)) if a is not None else None, "n", s, p, "cat")
         for o, d, c, a, s, p in rows], schemas.SALES_FACT)


def test_changed_segment_gives_two_ltv_rows(spark):
    fact = _fact(spark, [("1", dt.date(2024, 1, 1), 1, 10, "Retail", "Lamp"),
                         ("2", dt.date(2024, 2, 1), 1, 20, "Trade", "Lamp")])
    assert marts.customer_ltv(fact).count() == 2


def test_one_month_gives_no_delta(spark):
    fact = _fact(spark, [("1", dt.date(2024, 1, 1), 1, 10, "Retail", "Lamp"),
                         ("2", dt.date(2024, 1, 9), 1, 20, "Retail", "Lamp")])
    assert metrics.revenue_delta(fact).count() == 0


def test_zero_bases(spark):
    fact = _fact(spark, [("1", dt.date(2024, 1, 1), 1, 0, "Retail", "Lamp"),
                         ("2", dt.date(2024, 2, 1), 1, 30, "Retail", "Kettle"),
                         ("3", dt.date(2024, 2, 2), 2, -30, "Trade", "Kettle")])
    d = metrics.revenue_delta(fact).first()
    assert d["previous_revenue"] == 0 and d["percent_change"] == 0
    shares = {r["segment"]: r["share"] for r in metrics.segment_contribution(fact).collect()}
    assert shares == {"Retail": 0.0, "Trade": 0.0}


def test_threshold_edge_is_strict(spark):
    fact = _fact(spark, [("1", dt.date(2024, 1, 1), 1, 80, "Retail", "Lamp"),
                         ("2", dt.date(2024, 2, 1), 1, 120, "Retail", "Lamp")])
    assert metrics.sales_anomalies(fact).count() == 0
    assert [r["month"] for r in metrics.sales_anomalies(fact, factor=0.9).collect()] == ["2024-01"]


def test_no_data(spark):
    empty = spark.createDataFrame([], schemas.SALES_FACT)
    assert metrics.revenue_delta(empty).count() == 0
    assert metrics.sales_anomalies(empty).count() == 0
    assert metrics.product_leader(empty).count() == 0
    kpi = metrics.kpi_summary(empty).collect()
    assert "creased" not in kpi[0]["summary"]
    assert len(kpi) == 1
    k = kpi[0]
    assert (k["previous_revenue"], k["current_revenue"], k["percent_change"]) == (0.0, 0.0, 0.0)
    assert (k["top_product"], k["top_segment"], k["anomaly_count"]) == ("N/A", "N/A", 0)


def test_null_month_and_null_revenue_are_ignored_by_metrics(spark):
    fact = _fact(spark, [("1", None, 1, 500, "Retail", "Lamp"),
                         ("2", dt.date(2024, 1, 1), 1, 100, "Retail", "Lamp"),
                         ("3", dt.date(2024, 2, 1), 1, None, "Retail", "Lamp"),
                         ("4", dt.date(2024, 3, 1), 1, 50, "Retail", "Lamp")])
    monthly = {r["month"]: r["revenue"] for r in marts.monthly_revenue(fact).collect()}
    assert monthly == {None: 500.0, "2024-01": 100.0, "2024-02": None, "2024-03": 50.0}
    d = metrics.revenue_delta(fact).first()
    assert (d["previous_month"], d["current_month"]) == ("2024-01", "2024-03")
    change = metrics.monthly_revenue_change(fact).collect()
    assert [r["month"] for r in change] == ["2024-01", "2024-03"]


def test_keyword_priority(spark):
    # Questions are made up for the test.
    q = spark.createDataFrame(
        [(1, "Product anomalies by SEGMENT"), (2, "top PRODUCTS please"), (3, "anomalous months?"),
         (4, None), (5, "   "), (6, "Umsatz pro Monat")], "question_id long, question string")
    tags = {r["question_id"]: r["metric"] for r in questions.tag_questions(q).collect()}
    assert tags == {1: "revenue_by_segment", 2: "top_products", 3: "anomalies_sales",
                    4: "monthly_revenue", 5: "monthly_revenue", 6: "monthly_revenue"}


def test_anomaly_threshold_is_exact_in_cents(spark):
    # Months of 105.02 and 70.01: 0.8 * mean is 70.012, so 70.01 is below it. Rounding
    # 0.8 * total (140.024) to cents before comparing with 2 * 70.01 would say it is not.
    fact = _fact(spark, [("1", dt.date(2024, 1, 1), 1, 105.02, "Retail", "Lamp"),
                         ("2", dt.date(2024, 2, 1), 1, 70.01, "Retail", "Lamp")])
    assert [r["month"] for r in metrics.sales_anomalies(fact).collect()] == ["2024-02"]


def test_files_a_microsecond_apart_are_not_copies(spark):
    at = dt.datetime(2025, 1, 1, 10, 0, 0, 5)
    line = lambda name, when: (name, None, 1, None, 1, None, Decimal("2.00"), dt.date(2025, 1, 1), when)
    rows = [line("a", at), line("b", at.replace(microsecond=6)), line("c", at)]
    lines = spark.createDataFrame(rows, schemas.ORDER_LINES)
    assert [tuple(r) for r in audit.redelivered_files(lines).collect()] == [("a", "c", 1)]
