"""Analyst questions: keyword routing to a metric, answers from the sales fact, agreement with
the hosted planner's choices, and a learned router trained on those choices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salespark.operators import metrics

MONTHLY_REVENUE = "monthly_revenue"
TOP_PRODUCTS = "top_products"
REVENUE_BY_SEGMENT = "revenue_by_segment"
ANOMALIES_SALES = "anomalies_sales"
#: The metrics a question can be routed to.
METRICS = [MONTHLY_REVENUE, TOP_PRODUCTS, REVENUE_BY_SEGMENT, ANOMALIES_SALES]

#: Keyword rules, tried in order on the lower-cased text; the first substring found wins.
KEYWORD_RULES = [("segment", REVENUE_BY_SEGMENT), ("product", TOP_PRODUCTS),
                 ("anomal", ANOMALIES_SALES)]
DEFAULT_METRIC = MONTHLY_REVENUE


def keyword_metric(text: str | Column, rules=KEYWORD_RULES, default: str = DEFAULT_METRIC) -> Column:
    """The metric the keyword rules pick for a text; null or blank text gets the default."""
    lowered = F.lower(F.col(text) if isinstance(text, str) else text)
    expr = None
    for keyword, metric in rules:
        cond = F.coalesce(lowered.contains(keyword), F.lit(False))
        expr = F.when(cond, F.lit(metric)) if expr is None else expr.when(cond, F.lit(metric))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def tag_questions(questions: DataFrame, rules=KEYWORD_RULES) -> DataFrame:
    """``question_id``, ``metric`` by the keyword rules."""
    return questions.select("question_id", keyword_metric("question", rules).alias("metric"))


def metric_answers(fact: DataFrame, factor: float = metrics.DEFAULT_FACTOR) -> DataFrame:
    """One row per metric: its headline subject and number over the sales fact (four rows)."""
    delta = metrics.revenue_delta(fact)
    product = metrics.product_leader(fact)
    segment = metrics.segment_leader(fact)
    anomalies = metrics.sales_anomalies(fact, factor)
    parts = [
        delta.agg(F.max("current_month").alias("answer_subject"),
                  F.max("current_revenue").alias("answer_value"))
        .select(F.lit(MONTHLY_REVENUE).alias("metric"), "answer_subject", "answer_value"),
        product.agg(F.max("product").alias("answer_subject"), F.max("revenue").alias("answer_value"))
        .select(F.lit(TOP_PRODUCTS).alias("metric"), "answer_subject", "answer_value"),
        segment.agg(F.max("segment").alias("answer_subject"), F.max("revenue").alias("answer_value"))
        .select(F.lit(REVENUE_BY_SEGMENT).alias("metric"), "answer_subject", "answer_value"),
        anomalies.agg(F.count(F.lit(1)).cast("double").alias("answer_value"))
        .select(F.lit(ANOMALIES_SALES).alias("metric"), F.lit(None).cast("string").alias("answer_subject"),
                "answer_value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def answer_questions(questions: DataFrame, fact: DataFrame, rules=KEYWORD_RULES) -> DataFrame:
    """Each question with the headline number of the metric its keywords select."""
    answers = metric_answers(fact)  # exactly four rows: broadcasting is bounded
    return (tag_questions(questions, rules).join(F.broadcast(answers), "metric", "left")
            .select("question_id", "metric", "answer_subject", "answer_value"))


def keyword_agreement(questions: DataFrame, rules=KEYWORD_RULES) -> DataFrame:
    """Confusion counts of the planner's choice against the keyword tag, over labelled questions."""
    return (questions.where(F.col("chosen_tool").isNotNull())
            .select("chosen_tool", keyword_metric("question", rules).alias("metric"))
            .groupBy("chosen_tool", "metric").agg(F.count(F.lit(1)).alias("questions")))


# Reference SQL (DuckDB) stating each result over the export tables.
_KEYWORD_CASE = """CASE WHEN lower(question) LIKE '%segment%' THEN 'revenue_by_segment'
            WHEN lower(question) LIKE '%product%' THEN 'top_products'
            WHEN lower(question) LIKE '%anomal%' THEN 'anomalies_sales'
            ELSE 'monthly_revenue' END"""
KEYWORD_TAGS_SQL = f"SELECT question_id, {_KEYWORD_CASE} AS metric FROM questions"
KEYWORD_AGREEMENT_SQL = f"""
SELECT chosen_tool, {_KEYWORD_CASE} AS metric, count(*) AS questions
FROM questions WHERE chosen_tool IS NOT NULL GROUP BY 1, 2"""
QUESTION_ANSWERS_SQL = f"""
WITH months AS (
  SELECT strftime(order_date, '%Y-%m') AS month, sum(amount) AS revenue
  FROM sales_fact WHERE order_date IS NOT NULL GROUP BY 1 HAVING sum(amount) IS NOT NULL),
last_two AS (SELECT * FROM months ORDER BY month DESC LIMIT 2),
latest AS (
  SELECT month, CAST(revenue AS DOUBLE) AS revenue FROM last_two
  WHERE (SELECT count(*) FROM last_two) = 2 ORDER BY month DESC LIMIT 1),
products AS (SELECT product_name, sum(amount) AS revenue FROM sales_fact GROUP BY product_name),
top_product AS (
  SELECT product_name, CAST(revenue AS DOUBLE) AS revenue FROM products
  ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 1),
segments AS (SELECT segment, sum(amount) AS revenue FROM sales_fact GROUP BY segment),
segment_total AS (SELECT sum(revenue) AS total FROM segments),
top_segment AS (
  SELECT segment, CAST(revenue AS DOUBLE) AS revenue FROM segments, segment_total
  ORDER BY CASE WHEN revenue IS NULL THEN NULL WHEN coalesce(total, 0) = 0 THEN 0.0
                ELSE CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) * 100 END DESC NULLS LAST,
           segment ASC NULLS LAST LIMIT 1),
answers AS (
  SELECT 'monthly_revenue' AS metric, (SELECT month FROM latest) AS answer_subject,
         (SELECT revenue FROM latest) AS answer_value
  UNION ALL SELECT 'top_products', (SELECT product_name FROM top_product), (SELECT revenue FROM top_product)
  UNION ALL SELECT 'revenue_by_segment', (SELECT segment FROM top_segment), (SELECT revenue FROM top_segment)
  UNION ALL SELECT 'anomalies_sales', NULL,
    CAST((SELECT count(*) FROM months WHERE revenue < 0.8 * (SELECT avg(revenue) FROM months)) AS DOUBLE))
SELECT q.question_id, a.metric, a.answer_subject, a.answer_value
FROM (SELECT question_id, {_KEYWORD_CASE} AS metric FROM questions) q JOIN answers a ON a.metric = q.metric"""
