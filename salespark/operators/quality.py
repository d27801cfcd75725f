"""Data-quality profiling and the declared model tests.

Advisory profiles (null ids, repeated ids, volume and freshness) never fail a run. The declared
tests -- eleven not-null, four uniqueness and two relationship tests over the staged customers,
products and orders and the sales fact -- each become one row with a failure count; the report
gates publication of the marts. Every test is an aggregate, so each table is scanned once per
kind of test and every result has a fixed number of rows whatever the data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespark.operators.staging import stg_customers, stg_orders, stg_products

log = logging.getLogger(__name__)

STG_CUSTOMERS = "stg_customers"
STG_PRODUCTS = "stg_products"
STG_ORDERS = "stg_orders"
FCT_SALES = "fct_sales"

#: The declared not-null tests, in report order: (model, column).
NOT_NULL_TESTS = [
    (STG_CUSTOMERS, "customer_id"), (STG_CUSTOMERS, "customer_name"),
    (STG_PRODUCTS, "product_id"), (STG_PRODUCTS, "product_name"),
    (STG_ORDERS, "order_id"), (STG_ORDERS, "customer_id"), (STG_ORDERS, "product_id"),
    (STG_ORDERS, "amount"),
    (FCT_SALES, "order_id"), (FCT_SALES, "amount"), (FCT_SALES, "quantity"),
]
#: The declared uniqueness tests.
UNIQUE_TESTS = [(STG_CUSTOMERS, "customer_id"), (STG_PRODUCTS, "product_id"),
                (STG_ORDERS, "order_id"), (FCT_SALES, "order_id")]
#: The declared relationship tests: (model, column, parent model).
RELATIONSHIP_TESTS = [(STG_ORDERS, "customer_id", STG_CUSTOMERS),
                      (STG_ORDERS, "product_id", STG_PRODUCTS)]

TEST_COLUMNS = ["model", "column_name", "failures"]


def _models(customers: DataFrame, products: DataFrame, landing: DataFrame,
            fact: DataFrame) -> dict[str, DataFrame]:
    return {STG_CUSTOMERS: stg_customers(customers), STG_PRODUCTS: stg_products(products),
            STG_ORDERS: stg_orders(landing), FCT_SALES: fact}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_key_count(landing: DataFrame, key: str = "order_id") -> DataFrame:
    """One row: landing rows whose id is null (an empty string is not null)."""
    return landing.agg(F.count_if(F.col(key).isNull()).alias("null_order_ids"))


def duplicate_keys(landing: DataFrame, key: str = "order_id") -> DataFrame:
    """Ids occurring more than once, with their counts; the null id is one key."""
    return (landing.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def volume_and_freshness(landing: DataFrame) -> DataFrame:
    """One row: total rows and the latest order date."""
    return landing.agg(F.count(F.lit(1)).alias("row_count"),
                       F.max("order_date").alias("latest_order_date"))


def profile_parts(landing: DataFrame, key: str = "order_id") -> DataFrame:
    """The landing profile of the rows with and without an id. Parts of rows that share no id add up.

    Rows are first counted per id (partially, map-side), so a hot id adds one row per task.
    """
    per_id = landing.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.max("order_date").alias("_latest"))
    return per_id.groupBy(F.col(key).isNull().alias("without_id")).agg(
        F.sum("_n").alias("row_count"), F.count_if(F.col("_n") > 1).alias("duplicated_ids"),
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("duplicate_rows"),
        F.max("_latest").alias("latest_order_date"))


def profile_of(parts: DataFrame) -> DataFrame:
    """One row: rows, null ids, repeated ids, rows of repeated ids and latest date. The null id is one id."""
    nulls, rows = F.col("without_id"), F.col("row_count")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return parts.agg(
        total("row_count").alias("row_count"), total(F.when(nulls, rows)).alias("null_order_ids"),
        total(F.when(nulls, (rows > 1).cast("int")).otherwise(F.col("duplicated_ids"))).alias("duplicated_ids"),
        total(F.when(nulls, F.when(rows > 1, rows)).otherwise(F.col("duplicate_rows"))).alias("duplicate_rows"),
        F.max("latest_order_date").alias("latest_order_date"))


def landing_profile(landing: DataFrame, key: str = "order_id") -> DataFrame:
    """The profile of the whole landing table from one scan."""
    return profile_of(profile_parts(landing, key))


def check_not_null(customers: DataFrame, products: DataFrame, landing: DataFrame,
                   fact: DataFrame) -> DataFrame:
    """The eleven not-null tests: rows of each model where the column is null."""
    models = _models(customers, products, landing, fact)
    parts = []
    for model in (STG_CUSTOMERS, STG_PRODUCTS, STG_ORDERS, FCT_SALES):
        cols = [c for m, c in NOT_NULL_TESTS if m == model]
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols]))
        parts.append(counts.select(F.lit(model).alias("model"), stacked.alias("_t"))
                     .select("model", "_t.column_name", "_t.failures"))
    return _union(parts)


def _repeated_values(df: DataFrame, column: str) -> DataFrame:
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("_n")).agg(F.count_if(F.col("_n") > 1).alias("failures")))


def check_unique(customers: DataFrame, products: DataFrame, landing: DataFrame,
                 fact: DataFrame) -> DataFrame:
    """The four uniqueness tests: distinct non-null values occurring in more than one row."""
    models = _models(customers, products, landing, fact)
    return _union([
        _repeated_values(models[m], c).select(F.lit(m).alias("model"),
                                              F.lit(c).alias("column_name"), "failures")
        for m, c in UNIQUE_TESTS])


def orphan_keys(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Non-null keys of ``child`` that ``parent`` lacks, with their number of ``rows``.

    Rows are counted per key before the join, so a customer with a tenth of all rows is one row of it.
    """
    counted = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(parent.select(column), column, "left_anti")


def orphans(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Child rows whose non-null key matches no parent key (null keys never fail).

    The rows are matched with the few keys that fail, not with all of the parent.
    """
    return child.join(orphan_keys(child, column, parent).select(column), column, "left_semi")


def check_relationship(landing: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The two relationship tests: landing rows whose customer or product has no snapshot row."""
    parents = {STG_CUSTOMERS: customers, STG_PRODUCTS: products}
    return _union([
        orphan_keys(landing, c, parents[parent]).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures"))
        .select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), "failures")
        for m, c, parent in RELATIONSHIP_TESTS])


def _model_tests(df: DataFrame, model: str) -> DataFrame:
    """A model's not-null and uniqueness tests from one aggregation by its unique key.

    Rows are counted per key (map-side partial), with null counts of the other tested columns
    alongside, then folded into one row: one scan and one shuffle per model.
    """
    key = next(c for m, c in UNIQUE_TESTS if m == model)
    others = [c for m, c in NOT_NULL_TESTS if m == model and c != key]
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                  *[F.count_if(F.col(c).isNull()).alias(c) for c in others])
    folded = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias(key),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in others],
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("_unique"))
    tests = [F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("check_name"),
                      F.col(c).alias("failures"))
             for m, c in NOT_NULL_TESTS if m == model]
    tests.append(F.struct(F.lit(key).alias("column_name"), F.lit("unique").alias("check_name"),
                          F.col("_unique").alias("failures")))
    return (folded.select(F.lit(model).alias("model"), F.explode(F.array(*tests)).alias("_t"))
            .select("model", "_t.column_name", "_t.check_name", "_t.failures"))


def quality_report(customers: DataFrame, products: DataFrame, landing: DataFrame,
                   fact: DataFrame) -> DataFrame:
    """All seventeen declared tests, with ``passed`` when a test has no failures."""
    models = _models(customers, products, landing, fact)
    parts = [_model_tests(models[m], m) for m in (STG_CUSTOMERS, STG_PRODUCTS, STG_ORDERS, FCT_SALES)]
    parts.append(check_relationship(landing, customers, products)
                 .select("model", "column_name", F.lit("relationships").alias("check_name"), "failures"))
    return _union(parts).select("model", "column_name", "check_name", "failures",
                                (F.col("failures") == 0).alias("passed"))


def orphan_order_rows(landing: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Landing rows failing a relationship test, once per failing key."""
    cols = ["order_id", "customer_id", "product_id", "amount", "order_date", "source_file"]
    return (orphans(landing, "customer_id", customers).select(F.lit("customer").alias("failed_check"), *cols)
            .unionByName(orphans(landing, "product_id", products)
                         .select(F.lit("product").alias("failed_check"), *cols)))


#: Line problems in the order they are listed.
LINE_PROBLEMS = ["null_order_id", "null_customer_id", "null_product_id", "null_amount",
                 "null_quantity", "unknown_customer", "unknown_product"]


def validate_order_lines(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with the list of problems it has and whether it is quarantined.

    Dimension keys are deduplicated before the join, so each line meets at most one key.
    """
    cust = customers.select("customer_id").distinct().withColumn("_known_customer", F.lit(True))
    prod = products.select("product_id").distinct().withColumn("_known_product", F.lit(True))
    joined = lines.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    checks = {
        "null_order_id": F.col("order_id").isNull(),
        "null_customer_id": F.col("customer_id").isNull(),
        "null_product_id": F.col("product_id").isNull(),
        "null_amount": F.col("amount").isNull(),
        "null_quantity": F.col("quantity").isNull(),
        "unknown_customer": F.col("customer_id").isNotNull() & F.col("_known_customer").isNull(),
        "unknown_product": F.col("product_id").isNotNull() & F.col("_known_product").isNull(),
    }
    problems = F.filter(F.array(*[F.when(checks[p], F.lit(p)) for p in LINE_PROBLEMS]),
                        lambda x: x.isNotNull())
    extra = [c for c in lines.columns if c not in ("file_name", "order_id")]
    return joined.select("file_name", "order_id", problems.alias("problems"),
                         (F.size(problems) > 0).alias("quarantined"), *extra)


def log_advisory(name: str, value) -> None:
    """Advisory checks only log; they never fail a run."""
    log.warning("%s: %s", name, value)


# Reference SQL (DuckDB) stating each check over the export tables.
NULL_ORDER_ID_COUNT_SQL = """
SELECT count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids FROM landed_orders"""
REPEATED_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS occurrences FROM landed_orders GROUP BY order_id HAVING count(*) > 1"""
LANDING_VOLUME_SQL = """
SELECT count(*) AS row_count, max(order_date) AS latest_order_date FROM landed_orders"""
LANDING_PROFILE_SQL = """
WITH per_id AS (SELECT order_id, count(*) AS n FROM landed_orders GROUP BY order_id)
SELECT (SELECT count(*) FROM landed_orders) AS row_count,
       (SELECT count(*) FROM landed_orders WHERE order_id IS NULL) AS null_order_ids,
       (SELECT count(*) FROM per_id WHERE n > 1) AS duplicated_ids,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM per_id WHERE n > 1) AS duplicate_rows,
       (SELECT max(order_date) FROM landed_orders) AS latest_order_date"""

_NOT_NULL_PARTS = [
    ("stg_customers", "customer_id", "customer_rows", "customer_id"),
    ("stg_customers", "customer_name", "customer_rows", "name"),
    ("stg_products", "product_id", "product_rows", "product_id"),
    ("stg_products", "product_name", "product_rows", "product_name"),
    ("stg_orders", "order_id", "landed_orders", "order_id"),
    ("stg_orders", "customer_id", "landed_orders", "customer_id"),
    ("stg_orders", "product_id", "landed_orders", "product_id"),
    ("stg_orders", "amount", "landed_orders", "amount"),
    ("fct_sales", "order_id", "sales_fact", "order_id"),
    ("fct_sales", "amount", "sales_fact", "amount"),
    ("fct_sales", "quantity", "sales_fact", "quantity"),
]
NOT_NULL_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {src_col} IS NULL) AS failures "
    f"FROM {table}" for m, c, table, src_col in _NOT_NULL_PARTS)

_UNIQUE_PARTS = [("stg_customers", "customer_id", "customer_rows"),
                 ("stg_products", "product_id", "product_rows"),
                 ("stg_orders", "order_id", "landed_orders"),
                 ("fct_sales", "order_id", "sales_fact")]
UNIQUE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, "
    f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
    f" AS failures" for m, c, t in _UNIQUE_PARTS)

RELATIONSHIP_FAILURES_SQL = """
SELECT 'stg_orders' AS model, 'customer_id' AS column_name, count(*) AS failures
FROM landed_orders l
WHERE l.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_rows c WHERE c.customer_id = l.customer_id)
UNION ALL
SELECT 'stg_orders', 'product_id', count(*)
FROM landed_orders l
WHERE l.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_rows p WHERE p.product_id = l.product_id)"""

DECLARED_TESTS_SQL = f"""
SELECT model, column_name, check_name, failures, failures = 0 AS passed FROM (
  SELECT *, 'not_null' AS check_name FROM ({NOT_NULL_FAILURES_SQL})
  UNION ALL SELECT *, 'unique' FROM ({UNIQUE_FAILURES_SQL})
  UNION ALL SELECT *, 'relationships' FROM ({RELATIONSHIP_FAILURES_SQL}))"""

ORPHAN_LANDING_ROWS_SQL = """
SELECT 'customer' AS failed_check, order_id, customer_id, product_id, amount, order_date, source_file
FROM landed_orders l
WHERE l.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_rows c WHERE c.customer_id = l.customer_id)
UNION ALL
SELECT 'product', order_id, customer_id, product_id, amount, order_date, source_file
FROM landed_orders l
WHERE l.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_rows p WHERE p.product_id = l.product_id)"""

ORDER_LINE_PROBLEMS_SQL = """
WITH flagged AS (
  SELECT o.file_name, o.order_id,
         list_filter([
           CASE WHEN o.order_id IS NULL THEN 'null_order_id' END,
           CASE WHEN o.customer_id IS NULL THEN 'null_customer_id' END,
           CASE WHEN o.product_id IS NULL THEN 'null_product_id' END,
           CASE WHEN o.amount IS NULL THEN 'null_amount' END,
           CASE WHEN o.quantity IS NULL THEN 'null_quantity' END,
           CASE WHEN o.customer_id IS NOT NULL AND NOT EXISTS
                  (SELECT 1 FROM customer_rows c WHERE c.customer_id = o.customer_id)
                THEN 'unknown_customer' END,
           CASE WHEN o.product_id IS NOT NULL AND NOT EXISTS
                  (SELECT 1 FROM product_rows p WHERE p.product_id = o.product_id)
                THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS problems
  FROM order_files o)
SELECT file_name, order_id, problems, len(problems) > 0 AS quarantined FROM flagged"""
