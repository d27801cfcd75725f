"""Load bookkeeping and forensic reports over order files, the ledger and the landing table.

A file is identified by its exact name. The ingest rule lives here as a pure operator
(:func:`accepted_lines`) so the batch job, the stream and the audit all apply the same rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespark import schemas
from salespark.functions.ranking import with_sequence
from salespark.operators.keys import known_ids
from salespark.operators.staging import conform_orders

NOTHING_INSERTED = "already_loaded_or_duplicate_data"
ORDER_VALUE_COLUMNS = ["customer_id", "product_id", "quantity", "amount", "order_date"]


def ledger_names(ledger: DataFrame) -> DataFrame:
    return ledger.select("file_name").distinct()


def pending_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lines of files whose name is not in the ledger (exact text)."""
    return lines.join(ledger_names(ledger), "file_name", "left_anti")


def pending_files(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files not yet in the ledger, numbered in load (code-point name) order, with line counts."""
    files = pending_lines(lines, ledger).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"))
    ranked = with_sequence(files, [F.col("file_name").asc()], "load_order")
    return ranked.select("file_name", "load_order", "line_count")


def flag_pending_lines(lines: DataFrame, ledger: DataFrame, landing: DataFrame) -> DataFrame:
    """Every line of a pending file, with ``accepted`` saying whether an ingest appends it.

    A non-null id is accepted when the landing table lacks it, and only from the first pending
    file (by name) holding it, with all of that file's lines for it. A null id is accepted unless
    its file already appears in the landing table, which happens when a load stopped after
    appending and before recording its files.

    The rule is three left joins that add flags, so one scan of the lines serves both the
    appended rows and the per-file audit. The id-keyed joins share one partitioning by id; a hot id
    costs one partial row per task in the first-file aggregate, and adaptive execution splits the
    skewed join partitions.
    """
    pending = pending_lines(lines, ledger)
    first_files = (pending.where(F.col("order_id").isNotNull()).groupBy("order_id")
                   .agg(F.min("file_name").alias("_first_file")))
    # Only landed ids that occur in this batch matter. The semi join against the batch's ids lets
    # Spark filter the landing table's id column map-side (a broadcast once the batch's ids are
    # known to be small) instead of shuffling every id ever landed.
    landed_ids = (landing.select("order_id").where(F.col("order_id").isNotNull())
                  .join(first_files, "order_id", "left_semi").distinct()
                  .withColumn("_landed_id", F.lit(True)))
    landed_files = (landing.select(F.col("source_file").alias("file_name")).distinct()
                    .withColumn("_landed_file", F.lit(True)))
    flagged = (pending.join(landed_ids, "order_id", "left")
               .join(first_files, "order_id", "left")
               .join(landed_files, "file_name", "left"))
    accepted = (F.when(F.col("order_id").isNotNull(),
                       F.col("_landed_id").isNull() & (F.col("file_name") == F.col("_first_file")))
                .otherwise(F.col("_landed_file").isNull()))
    return flagged.select(*lines.columns, accepted.alias("accepted"))


def accepted_lines(lines: DataFrame, ledger: DataFrame, landing: DataFrame) -> DataFrame:
    """Lines of pending files that an ingest appends, as order lines."""
    return flag_pending_lines(lines, ledger, landing).where("accepted").select(*lines.columns)


def ingested_rows_of(flagged: DataFrame) -> DataFrame:
    """Appended rows, in landing layout without the load timestamp, from flagged lines."""
    return conform_orders(flagged.where("accepted")).select(*schemas.INGESTED_COLUMNS)


def ingested_rows(lines: DataFrame, ledger: DataFrame, landing: DataFrame) -> DataFrame:
    """The rows an ingest appends, in landing layout without the load timestamp."""
    return ingested_rows_of(flag_pending_lines(lines, ledger, landing))


def audit_of(flagged: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Per pending file: lines read, lines inserted and why nothing was inserted.

    ``files`` (file_name) adds files that were read and have no line.
    """
    rows = flagged.select("file_name", F.lit(1).alias("line"), "accepted")
    if files is not None:
        rows = rows.unionAll(files.select("file_name", F.lit(None).cast("int"), F.lit(False)))
    return (rows.groupBy("file_name")
            .agg(F.count("line").alias("rows_read"),
                 F.count_if(F.col("accepted")).alias("rows_inserted"))
            .withColumn("reason", F.when(F.col("rows_inserted") == 0, F.lit(NOTHING_INSERTED))))


def load_audit(lines: DataFrame, ledger: DataFrame, landing: DataFrame) -> DataFrame:
    """The audit of an ingest, computed before anything is appended."""
    return audit_of(flag_pending_lines(lines, ledger, landing))


def unrecorded_files(landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose lines are in the landing table but whose names are not in the ledger."""
    return (landing.groupBy(F.col("source_file").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("landed_rows"),
                 F.min("created_at").alias("first_loaded_at"),
                 F.max("created_at").alias("last_loaded_at"))
            .join(ledger_names(ledger), "file_name", "left_anti"))


def ledger_reconciliation(lines: DataFrame, ledger: DataFrame, landing: DataFrame) -> DataFrame:
    """Where each file name stands across the folder, the ledger and the landing table."""
    folder = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("folder_lines"))
    entries = ledger.groupBy("file_name").agg(F.count(F.lit(1)).alias("ledger_entries"))
    landed = (landing.groupBy(F.col("source_file").alias("file_name"))
              .agg(F.count(F.lit(1)).alias("landed_rows")))
    joined = folder.join(entries, "file_name", "full").join(landed, "file_name", "full")
    in_folder = F.col("folder_lines").isNotNull()
    in_ledger = F.col("ledger_entries").isNotNull()
    in_landing = F.col("landed_rows").isNotNull()
    status = (F.when(in_folder & ~in_ledger, F.lit("pending"))
              .when(in_landing & ~in_ledger, F.lit("unrecorded"))
              .when(in_ledger & ~in_folder, F.lit("removed"))
              .otherwise(F.lit("done")))
    return joined.select(
        "file_name", in_folder.alias("in_folder"), in_ledger.alias("in_ledger"),
        in_landing.alias("in_landing"),
        F.coalesce("ledger_entries", F.lit(0)).cast("bigint").alias("ledger_entries"),
        F.coalesce("folder_lines", F.lit(0)).cast("bigint").alias("folder_lines"),
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        status.alias("status"))


def ignored_corrections(lines: DataFrame, landing: DataFrame) -> DataFrame:
    """Pairs of a file line and a landed row with the same id, from different files, whose values
    differ: corrections the load ignored.

    Identical lines (and identical landed rows) are counted before the join, so repeats meet once
    and the pair count is restored afterwards; only distinct versions of an id are paired.
    """
    keys = ["order_id"] + ORDER_VALUE_COLUMNS
    file_versions = (lines.where(F.col("order_id").isNotNull())
                     .groupBy("file_name", *keys).agg(F.count(F.lit(1)).alias("_nf")))
    landed_versions = (landing.where(F.col("order_id").isNotNull())
                       .groupBy("source_file", *keys).agg(F.count(F.lit(1)).alias("_nl"))
                       .select("source_file", "order_id", "_nl",
                               *[F.col(c).alias(f"l_{c}") for c in ORDER_VALUE_COLUMNS]))
    differs = None
    for c in ORDER_VALUE_COLUMNS:
        d = ~F.col(c).eqNullSafe(F.col(f"l_{c}"))
        differs = d if differs is None else differs | d
    pairs = (file_versions.join(landed_versions, "order_id")
             .where((F.col("file_name") != F.col("source_file")) & differs))
    return (pairs.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), (F.col("_nf") * F.col("_nl")).cast("int"))))
            .select("order_id", "file_name", "source_file",
                    F.col("l_quantity").alias("landed_quantity"), F.col("quantity").alias("file_quantity"),
                    F.col("l_amount").alias("landed_amount"), F.col("amount").alias("file_amount")))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """An order-independent fingerprint of each file's multiset of lines.

    Each line's typed values are hashed twice (64-bit, with a flag for each null, which the hash
    itself skips) and the hashes are summed as exact decimals, together with the line count. Equal
    files have equal fingerprints; a false match needs two independent 64-bit sums to collide.
    """
    columns = [F.col(c) for c in schemas.ORDER_LINE_COLUMNS if c != "file_name"]
    body = columns + [c.isNull() for c in columns]
    h1 = F.xxhash64(*body).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("#"), *body).cast("decimal(38,0)")
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"),
                                          F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Pairs of differently named files with the same lines: (original, copy, lines)."""
    fp = file_fingerprints(lines)
    a = fp.select(F.col("file_name").alias("original_file"), "lines", "_h1", "_h2")
    b = fp.select(F.col("file_name").alias("copy_file"), "lines", "_h1", "_h2")
    return (a.join(b, ["lines", "_h1", "_h2"])
            .where(F.col("original_file") < F.col("copy_file"))
            .select("original_file", "copy_file", "lines"))


FILE_DATE_PATTERN = r"^orders_(\d{4}-\d{2}-\d{2})"


def late_order_lines(lines: DataFrame) -> DataFrame:
    """Lines of dated files (``orders_YYYY-MM-DD...``) whose order date precedes the file date."""
    file_date = F.try_to_date(F.regexp_extract("file_name", FILE_DATE_PATTERN, 1), "yyyy-MM-dd")
    return (lines.select("file_name", "order_id", "order_date", file_date.alias("file_date"))
            .where(F.col("file_date").isNotNull() & (F.col("order_date") < F.col("file_date")))
            .withColumn("days_late", F.datediff("file_date", "order_date").cast("int")))


def landing_fact_gap(landing: DataFrame, fact: DataFrame) -> DataFrame:
    """Per source file, landing rows whose non-null id never reached the fact, and their amount."""
    missing = landing.where(F.col("order_id").isNotNull()).join(known_ids(fact), "order_id", "left_anti")
    return missing.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("missing_rows"),
        F.sum("amount").cast(schemas.MONEY).alias("missing_amount"))


def changed_customer_attributes(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored (customer, name, segment) versions that differ from a current snapshot listing."""
    stored = (fact.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id", F.col("customer_name").alias("stored_name"),
                       F.col("segment").alias("stored_segment"))
              .agg(F.count(F.lit(1)).alias("fact_rows")))
    current = customers.select("customer_id", F.col("name").alias("current_name"),
                               F.col("segment").alias("current_segment"))
    return (stored.join(current, "customer_id")
            .where(~F.col("stored_name").eqNullSafe(F.col("current_name"))
                   | ~F.col("stored_segment").eqNullSafe(F.col("current_segment")))
            .select("customer_id", "stored_name", "stored_segment", "current_name",
                    "current_segment", "fact_rows"))


def conflicting_customer_listings(customers: DataFrame) -> DataFrame:
    """Customer ids listed more than once, with listing and distinct-version counts."""
    versions = customers.groupBy("customer_id", "name", "segment", "country").agg(
        F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("customer_id")
            .agg(F.sum("_n").cast("bigint").alias("listings"),
                 F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("listings") > 1))


# Reference SQL (DuckDB) stating each report over the export tables.
PENDING_FILE_ORDER_SQL = """
WITH files AS (
  SELECT file_name, count(*) AS line_count FROM order_files o
  WHERE NOT EXISTS (SELECT 1 FROM file_ledger g WHERE g.file_name = o.file_name)
  GROUP BY file_name)
SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS load_order, line_count
FROM files"""

#: Lines of pending files that an ingest accepts (shared by several SQL statements below).
ACCEPTED_LINES_SQL = """
WITH pending AS (
  SELECT * FROM order_files o
  WHERE NOT EXISTS (SELECT 1 FROM file_ledger g WHERE g.file_name = o.file_name)),
fresh AS (
  SELECT * FROM pending p
  WHERE p.order_id IS NULL
     OR NOT EXISTS (SELECT 1 FROM landed_orders l WHERE l.order_id = p.order_id))
SELECT f.* FROM fresh f
WHERE (f.order_id IS NOT NULL
       AND f.file_name = (SELECT min(x.file_name) FROM fresh x WHERE x.order_id = f.order_id))
   OR (f.order_id IS NULL
       AND NOT EXISTS (SELECT 1 FROM landed_orders l WHERE l.source_file = f.file_name))"""

LOAD_AUDIT_SQL = f"""
WITH accepted AS ({ACCEPTED_LINES_SQL}),
read AS (
  SELECT file_name, count(*) AS rows_read FROM order_files o
  WHERE NOT EXISTS (SELECT 1 FROM file_ledger g WHERE g.file_name = o.file_name)
  GROUP BY file_name),
inserted AS (SELECT file_name, count(*) AS n FROM accepted GROUP BY file_name)
SELECT r.file_name, r.rows_read, coalesce(i.n, 0) AS rows_inserted,
       CASE WHEN coalesce(i.n, 0) = 0 THEN 'already_loaded_or_duplicate_data' END AS reason
FROM read r LEFT JOIN inserted i ON i.file_name = r.file_name"""

FILE_STATUS_SQL = """
WITH names AS (
  SELECT file_name FROM order_files UNION SELECT file_name FROM file_ledger
  UNION SELECT source_file FROM landed_orders),
folder AS (SELECT file_name, count(*) AS n FROM order_files GROUP BY file_name),
ledger AS (SELECT file_name, count(*) AS n FROM file_ledger GROUP BY file_name),
landed AS (SELECT source_file AS file_name, count(*) AS n FROM landed_orders GROUP BY source_file)
SELECT names.file_name, folder.n IS NOT NULL AS in_folder, ledger.n IS NOT NULL AS in_ledger,
       landed.n IS NOT NULL AS in_landing, coalesce(ledger.n, 0) AS ledger_entries,
       coalesce(folder.n, 0) AS folder_lines, coalesce(landed.n, 0) AS landed_rows,
       CASE WHEN folder.n IS NOT NULL AND ledger.n IS NULL THEN 'pending'
            WHEN landed.n IS NOT NULL AND ledger.n IS NULL THEN 'unrecorded'
            WHEN ledger.n IS NOT NULL AND folder.n IS NULL THEN 'removed'
            ELSE 'done' END AS status
FROM names
LEFT JOIN folder ON folder.file_name = names.file_name
LEFT JOIN ledger ON ledger.file_name = names.file_name
LEFT JOIN landed ON landed.file_name = names.file_name"""

IGNORED_CORRECTIONS_SQL = """
SELECT o.order_id, o.file_name, l.source_file, l.quantity AS landed_quantity,
       o.quantity AS file_quantity, l.amount AS landed_amount, o.amount AS file_amount
FROM order_files o JOIN landed_orders l ON l.order_id = o.order_id
WHERE o.file_name <> l.source_file
  AND (o.customer_id IS DISTINCT FROM l.customer_id OR o.product_id IS DISTINCT FROM l.product_id
       OR o.quantity IS DISTINCT FROM l.quantity OR o.amount IS DISTINCT FROM l.amount
       OR o.order_date IS DISTINCT FROM l.order_date)"""

SAME_CONTENT_FILES_SQL = """
WITH lines AS (
  SELECT file_name,
         concat_ws(chr(31), coalesce(order_id, chr(0)), coalesce(CAST(customer_id AS VARCHAR), chr(0)),
                   coalesce(CAST(product_id AS VARCHAR), chr(0)), coalesce(CAST(quantity AS VARCHAR), chr(0)),
                   coalesce(CAST(unit_price AS VARCHAR), chr(0)), coalesce(CAST(amount AS VARCHAR), chr(0)),
                   coalesce(CAST(order_date AS VARCHAR), chr(0)), coalesce(CAST(created_at AS VARCHAR), chr(0)))
           AS line
  FROM order_files),
content AS (
  SELECT file_name, count(*) AS lines, string_agg(line, chr(30) ORDER BY line) AS body
  FROM lines GROUP BY file_name)
SELECT a.file_name AS original_file, b.file_name AS copy_file, a.lines
FROM content a JOIN content b ON a.body = b.body AND a.file_name < b.file_name"""

LATE_LINES_SQL = """
WITH dated AS (
  SELECT file_name, order_id, order_date,
         TRY_CAST(regexp_extract(file_name, '^orders_(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date
  FROM order_files)
SELECT file_name, order_id, order_date, file_date,
       CAST(date_diff('day', order_date, file_date) AS INTEGER) AS days_late
FROM dated WHERE file_date IS NOT NULL AND order_date < file_date"""

LANDING_ROWS_MISSING_FROM_FACT_SQL = """
SELECT source_file, count(*) AS missing_rows, CAST(sum(amount) AS DECIMAL(18, 2)) AS missing_amount
FROM landed_orders l
WHERE l.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales_fact f WHERE f.order_id = l.order_id)
GROUP BY source_file"""

STALE_CUSTOMER_ATTRIBUTES_SQL = """
WITH stored AS (
  SELECT customer_id, customer_name AS stored_name, segment AS stored_segment, count(*) AS fact_rows
  FROM sales_fact WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.customer_id, s.stored_name, s.stored_segment, c.name AS current_name,
       c.segment AS current_segment, s.fact_rows
FROM stored s JOIN customer_rows c ON c.customer_id = s.customer_id
WHERE s.stored_name IS DISTINCT FROM c.name OR s.stored_segment IS DISTINCT FROM c.segment"""

REPEATED_CUSTOMER_LISTINGS_SQL = """
WITH versions AS (
  SELECT customer_id, name, segment, country, count(*) AS n FROM customer_rows GROUP BY ALL)
SELECT customer_id, CAST(sum(n) AS BIGINT) AS listings, count(*) AS distinct_versions
FROM versions GROUP BY customer_id HAVING sum(n) > 1"""
