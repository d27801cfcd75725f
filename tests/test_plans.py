"""Physical plans: built-in expressions only, partial aggregation, no funnel into one task."""

import re

import pytest

from salespark.plans import reports, views


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["monthly_revenue", "top_products", "customer_ltv", "customer_ltv_by_id", "product_contribution",
           "segment_leader", "kpi_summary", "quality_report", "landing_profile", "load_audit",
           "first_file_wins", "ignored_corrections", "redelivered_files", "answer_questions",
           "order_lines_checked", "ledger_reconciliation", "mart_reconciliation"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_report_plans(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_dir}/sf0.001"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_marts_aggregate_partially_before_the_shuffle(spark, data_dir):
    df = reports.top_products(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "partial_sum" in plan


def test_marts_are_reconciled_with_two_scans_of_the_fact(spark, data_dir):
    df = reports.mart_reconciliation(spark, f"{data_dir}/sf0.001")
    scans = re.findall(r"ReadSchema: (\S+)", _plan(df))
    # The fact's own total reads amounts alone; the plan names this subquery twice but runs it once.
    assert len([s for s in scans if s != "struct<amount:decimal(18,2)>"]) == 1
    df.collect()
    assert "ReusedSubquery" in _plan(df)


def test_published_views_store_no_rows_and_are_listed(spark, data_dir):
    folder = f"{data_dir}/odd"
    listed = {r.view_name: r for r in views.publish_model_views(spark, folder).collect()}
    assert set(listed) == {"stg_customers", "stg_products", "stg_orders", "int_sales_enriched"}
    assert listed["stg_customers"].column_names == ["customer_id", "customer_name", "segment"]
    assert listed["int_sales_enriched"].row_count == spark.read.parquet(f"{folder}/sales_fact.parquet").count()
    assert spark.table("stg_products").columns == listed["stg_products"].column_names


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = reports.landing_fact_gap(spark, f"{data_dir}/sf0.001")
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(order_id)]" in formatted
    assert "ReadSchema: struct<order_id:string,amount:decimal(18,2),source_file:string>" in formatted


def test_product_ranking_does_not_use_one_partition(spark, data_dir):
    df = reports.products_ranked(spark, f"{data_dir}/sf0.001")
    df.collect()
    lines = _plan(df).splitlines()
    # The only single-partition exchange carries one row count per partition, never product rows.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[_part" in lines[i + 1]
    ranks = [r["revenue_rank"] for r in df.collect()]
    assert ranks == list(range(1, len(ranks) + 1))
