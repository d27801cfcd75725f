"""Reports over a folder of export tables, one function per report, each ``(spark, folder)``.

``folder`` holds the Parquet exports: ``customer_rows``, ``product_rows``, ``order_files`` (order
CSV lines with their file name), ``landed_orders``, ``file_ledger``, ``sales_fact`` and
``questions``. Each function returns a DataFrame; most are lazy, some store intermediate
tables or log a count first.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from salespark import schemas
from salespark.operators import (audit, customers, fact as fact_ops, history, keys, loads, marts, metrics, products,
                                 quality, questions, staging)
from salespark.session import materialize
from salespark.sources import tables as T

log = logging.getLogger(__name__)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return T.read_table(spark, folder, name)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, T.ORDER_FILES).select(*schemas.ORDER_LINE_COLUMNS)


# -- staging and keys ---------------------------------------------------------------------------

def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_customers(_t(spark, folder, T.CUSTOMER_ROWS))


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_products(_t(spark, folder, T.PRODUCT_ROWS))


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_orders(_t(spark, folder, T.LANDED_ORDERS))


def sales_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return staging.sales_enriched(_t(spark, folder, T.SALES_FACT))


def conform_orders(spark: SparkSession, folder: str) -> DataFrame:
    return staging.conform_orders(_lines(spark, folder))


def first_file_wins(spark: SparkSession, folder: str) -> DataFrame:
    return keys.first_file_wins(_lines(spark, folder))


def new_keys_only(spark: SparkSession, folder: str) -> DataFrame:
    return keys.new_keys_only(_lines(spark, folder), _t(spark, folder, T.LANDED_ORDERS))


def above_high_water(spark: SparkSession, folder: str) -> DataFrame:
    return keys.above_high_water(_t(spark, folder, T.LANDED_ORDERS).select(*schemas.LANDING_COLUMNS),
                                 _t(spark, folder, T.SALES_FACT))


# -- marts ----------------------------------------------------------------------------------------

def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, T.SALES_FACT)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return marts.monthly_revenue(_fact(spark, folder))


def revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return marts.revenue_by_segment(_fact(spark, folder))


def revenue_by_segment_day(spark: SparkSession, folder: str) -> DataFrame:
    return marts.revenue_by_segment_day(_fact(spark, folder))


def revenue_by_segment_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.revenue_by_segment_month(_fact(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_products(_fact(spark, folder))


def top_products_day(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_products_day(_fact(spark, folder))


def top_products_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_products_month(_fact(spark, folder))


def customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    return marts.customer_ltv(_fact(spark, folder))


def customer_ltv_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return marts.customer_ltv_by_id(_fact(spark, folder), _t(spark, folder, T.CUSTOMER_ROWS))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return marts.revenue_by_category(_fact(spark, folder))


def segment_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.segment_share_by_month(_fact(spark, folder))


def mart_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the top products mart, as a quick look."""
    return marts.top_products(_fact(spark, folder)).limit(n)


# -- metrics --------------------------------------------------------------------------------------

def products_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.products_ranked(_fact(spark, folder))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.mart_reconciliation(_fact(spark, folder))


def revenue_delta(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.revenue_delta(_fact(spark, folder))


def monthly_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_revenue_change(_fact(spark, folder))


def product_contribution(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.product_contribution(_fact(spark, folder))


def segment_contribution(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.segment_contribution(_fact(spark, folder))


def sales_anomalies(spark: SparkSession, folder: str, factor: float = metrics.DEFAULT_FACTOR) -> DataFrame:
    return metrics.sales_anomalies(_fact(spark, folder), factor)


def product_leader(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.product_leader(_fact(spark, folder))


def segment_leader(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.segment_leader(_fact(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.kpi_summary(_fact(spark, folder))


# -- customers and months over time ------------------------------------------------------------------

def customer_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_first_purchase(_fact(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return history.cohort_retention(_fact(spark, folder))


def monthly_revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return history.monthly_revenue_restatements(_t(spark, folder, T.LANDED_ORDERS))


def sales_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return history.sales_funnel(_t(spark, folder, T.EVENTS))


# -- data quality -----------------------------------------------------------------------------------

def _four(spark: SparkSession, folder: str):
    return (_t(spark, folder, T.CUSTOMER_ROWS), _t(spark, folder, T.PRODUCT_ROWS),
            _t(spark, folder, T.LANDED_ORDERS), _fact(spark, folder))


def null_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Null landing ids; the count is logged as an advisory and never fails the run."""
    result = quality.null_key_count(_t(spark, folder, T.LANDED_ORDERS)).cache()
    quality.log_advisory("landing rows with a null order id", result.first()["null_order_ids"])
    return result


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated landing ids; their number is logged as a warning and never fails the run."""
    result = materialize(quality.duplicate_keys(_t(spark, folder, T.LANDED_ORDERS)), "duplicate-keys")
    quality.log_advisory("order ids landed more than once", result.count())
    return result


def volume_and_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.volume_and_freshness(_t(spark, folder, T.LANDED_ORDERS))


def landing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.landing_profile(_t(spark, folder, T.LANDED_ORDERS))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(*_four(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(*_four(spark, folder))


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_relationship(_t(spark, folder, T.LANDED_ORDERS),
                                      _t(spark, folder, T.CUSTOMER_ROWS),
                                      _t(spark, folder, T.PRODUCT_ROWS))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(*_four(spark, folder))


def orphan_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_order_rows(_t(spark, folder, T.LANDED_ORDERS),
                                     _t(spark, folder, T.CUSTOMER_ROWS),
                                     _t(spark, folder, T.PRODUCT_ROWS))


# -- load bookkeeping and forensics --------------------------------------------------------------

def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    return audit.pending_files(_lines(spark, folder), _t(spark, folder, T.FILE_LEDGER))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.load_audit(_lines(spark, folder), _t(spark, folder, T.FILE_LEDGER),
                            _t(spark, folder, T.LANDED_ORDERS))


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audit.ledger_reconciliation(_lines(spark, folder), _t(spark, folder, T.FILE_LEDGER),
                                       _t(spark, folder, T.LANDED_ORDERS))


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return audit.ignored_corrections(_lines(spark, folder), _t(spark, folder, T.LANDED_ORDERS))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return audit.redelivered_files(_lines(spark, folder))


def late_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_order_lines(_lines(spark, folder))


def landing_fact_gap(spark: SparkSession, folder: str) -> DataFrame:
    return audit.landing_fact_gap(_t(spark, folder, T.LANDED_ORDERS), _fact(spark, folder))


def changed_customer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return audit.changed_customer_attributes(_fact(spark, folder), _t(spark, folder, T.CUSTOMER_ROWS))


def conflicting_customer_listings(spark: SparkSession, folder: str) -> DataFrame:
    return audit.conflicting_customer_listings(_t(spark, folder, T.CUSTOMER_ROWS))


def load_health(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_health(_t(spark, folder, T.LANDED_ORDERS), _t(spark, folder, T.CUSTOMER_ROWS),
                             _t(spark, folder, T.PRODUCT_ROWS))


def underpriced_orders(spark: SparkSession, folder: str) -> DataFrame:
    return loads.underpriced_orders(_t(spark, folder, T.LANDED_ORDERS), _t(spark, folder, T.PRODUCT_ROWS))


# -- customers and products -----------------------------------------------------------------------

def score_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.score_customers(_fact(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return products.products_bought_together(_fact(spark, folder))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return products.revenue_change_drivers(_fact(spark, folder))


# -- questions ------------------------------------------------------------------------------------

def tag_questions(spark: SparkSession, folder: str) -> DataFrame:
    return questions.tag_questions(_t(spark, folder, T.QUESTIONS))


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    return questions.answer_questions(_t(spark, folder, T.QUESTIONS), _fact(spark, folder))


def question_keyword_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return questions.keyword_agreement(_t(spark, folder, T.QUESTIONS))


# -- fact candidates (no write) ---------------------------------------------------------------------

def refresh_candidates(spark: SparkSession, folder: str, mode: str = fact_ops.NEW_KEYS) -> DataFrame:
    """The rows a refresh would append, with current attributes, without writing them."""
    return fact_ops.refresh_rows(_t(spark, folder, T.LANDED_ORDERS), _fact(spark, folder),
                                 _t(spark, folder, T.CUSTOMER_ROWS), _t(spark, folder, T.PRODUCT_ROWS),
                                 mode)


def order_lines_checked(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_order_lines(_lines(spark, folder), _t(spark, folder, T.CUSTOMER_ROWS),
                                        _t(spark, folder, T.PRODUCT_ROWS))

