"""Differences between sources against SQL over the same tables."""

import duckdb
import pytest

from salespark.llm import divergence, words


def by_sql(docs):
    con = duckdb.connect()
    con.register("documents", docs)
    return sorted(con.execute(divergence.SOURCE_DIFFERENCES_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_sql(spark, data_dir, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/{folder}/documents.parquet')")
    got = sorted(map(tuple, divergence.audit_sources(spark, f"{data_dir}/{folder}").collect()))
    assert got == sorted(con.execute(divergence.SOURCE_DIFFERENCES_SQL).fetchall()) and got


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 5)
    rows = [("en", "a", "The the É1é"), ("en", "b", "the cat. Ö"), ("en", None, None), ("en", "c", "")] * 31
    rows += [(None, "a", "x y"), (None, "b", "x"), ("xx", "a", "alone"), ("en", "c", "rare words")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, source string, text string, term int")
    got = sorted(map(tuple, divergence.compare_sources(docs).collect()))
    assert got == by_sql(docs.toPandas())
    assert ("", "a", "pair", "b", 0, 1) in got and len([r for r in got if r[0] == "en" and r[2] == "pair"]) == 12
    assert divergence.compare_sources(docs.where("false")).count() == 0


def test_long_texts_are_counted_piece_by_piece():
    text = ("Aa bb, " * 50 + "c" * 100).encode()
    whole = words.count_words(text, divergence.TERMS)
    assert whole == {b"aa": 50, b"bb": 50, b"c" * 100: 1}
    assert all(words.count_words(text, divergence.TERMS, piece) == whole for piece in (1, 7, 64, 449))
