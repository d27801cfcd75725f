"""Compare Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ["customer_rows", "product_rows", "order_files", "landed_orders", "file_ledger",
          "sales_fact", "questions", "events"]


def connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (Decimal, float, int)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _sort_key(row):
    return tuple((t, round(x, 4)) if t == "n" else (t, repr(x)) for t, x in row)


def _same(a, b):
    if a[0] == "n" and b[0] == "n":
        return a[1] == b[1] or abs(a[1] - b[1]) <= 1e-9 * max(1.0, abs(a[1]), abs(b[1]))
    return a == b


def difference(spark_rows, sql_rows):
    """None when the two results are equal as multisets (doubles to 1e-9 relative), else why not."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_sort_key)
    if len(left) != len(right):
        return f"{len(left)} rows from Spark, {len(right)} from SQL"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            return f"Spark row {a} differs from SQL row {b}"
    return None


def check(df, sql: str, folder: str):
    cur = connect(folder).execute(sql)
    want = cur.fetchall()
    assert df.columns == [d[0] for d in cur.description]
    problem = difference([tuple(r) for r in df.collect()], want)
    assert problem is None, problem
