"""The learned question router and the JSON export."""

import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from salespark.operators import marts, questions, router
from salespark.plans import table_jobs
from salespark.session import scratch_dir
from salespark.sources import tables as T


def test_router_beats_keywords_on_held_out_questions(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    model_path = scratch_dir(spark, "test-router")
    routed = table_jobs.learn_question_router(spark, folder, model_path)
    q = T.read_table(spark, folder, T.QUESTIONS)
    held = q.where(F.col("chosen_tool").isNotNull() & (F.col("question_id") % 5 == 0))
    scored = held.join(routed, "question_id").select(
        (F.col("predicted_tool") == F.col("chosen_tool")).cast("int").alias("model"),
        (questions.keyword_metric("question") == F.col("chosen_tool")).cast("int").alias("keywords"))
    acc = scored.agg(F.avg("model"), F.avg("keywords")).first()
    assert acc[0] >= acc[1] - 0.02
    unlabelled = q.where(F.col("chosen_tool").isNull()).count()
    assert routed.count() == unlabelled + held.count()
    assert {r[0] for r in routed.select("predicted_tool").distinct().collect()} <= set(questions.METRICS)
    reloaded = router.route(PipelineModel.load(model_path), held)
    assert reloaded.count() == held.count()


def test_json_export_round_trips(spark, data_dir):
    folder = f"{data_dir}/odd"
    fact = T.read_table(spark, folder, T.SALES_FACT)
    for name in table_jobs.EXPORTABLE_MARTS:
        records = [json.loads(r["json_record"]) for r in table_jobs.mart_json(fact, name).collect()]
        mart = marts.build_mart(fact, name)
        rows = [r.asDict() for r in mart.collect()]
        as_json = [json.loads(json.dumps(r, default=str)) for r in rows]
        key = lambda d: json.dumps(d, sort_keys=True)
        assert sorted(records, key=key) == sorted(as_json, key=key)
        assert all(set(rec) == set(mart.columns) for rec in records)


def test_json_export_refuses_unknown_marts(spark, data_dir):
    with pytest.raises(ValueError):
        table_jobs.export_mart_json(spark, f"{data_dir}/sf0.001", "monthly_revenue_month")
