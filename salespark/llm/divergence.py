"""Audit how the sources of a corpus differ in their words, language by language.

Words are counted inside the tasks that read the texts: one table of 256 bytes lowers letters and blanks
everything that parts words, and each document is split and counted once. What leaves a task is one row
for each language, source and term with its counts, which Spark adds up. A language keeps the terms that
enough of its documents hold. The rate of a term in a source or language is stated per billion words,
smoothed by five occurrences, as a whole number; sources are compared by the sum of the differences.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salespark.llm.corpus import by_steps, table
from salespark.llm.words import count_words, word_table
from salespark.session import materialize

#: Words are runs of letters and of anything outside ASCII.
TERMS = word_table({*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})
#: Terms that a task holds before it hands on their counts.
HELD_TERMS = 400_000
#: Numbers that are compared at a time when sources are set against each other.
CELLS = 1 << 21


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, docs, n``: documents that hold a term, and how often it occurs in them."""
    names = ["lang", "source", "term", "docs", "n"]

    def batch_of(held):
        columns = [[], [], [], [], []]
        for (lang, source), (documents, occurrences) in held.items():
            columns[0] += [lang] * len(documents)
            columns[1] += [source] * len(documents)
            columns[2] += documents.keys()
            columns[3] += documents.values()
            columns[4] += map(occurrences.__getitem__, documents)
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def run(batches):
        held = defaultdict(lambda: (Counter(), Counter()))
        for batch in by_steps(batches):
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                counts = count_words(text, TERMS)
                documents, occurrences = held[lang, source]
                documents.update(counts.keys())
                occurrences.update(counts)
            if sum(len(documents) for documents, _ in held.values()) > HELD_TERMS:
                yield batch_of(held)
                held.clear()
        yield batch_of(held)
    counted = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "lang string, source string, term binary, docs long, n long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def _rate(n: Column | str, words: Column | str, terms: Column | str) -> Column:
    """Occurrences per billion words, smoothed by five of each term; decimals keep large counts exact."""
    exact = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(25,0)")
    return F.lit(1).cast("long") + F.call_function(
        "div", (exact(n) + 5) * F.lit(1_000_000_000).cast("decimal(10,0)"), exact(words) + exact(terms) * 5)


def _distances(rates: DataFrame) -> DataFrame:
    """``lang, a, b, value``: the summed difference of the rates of two sources, by their numbers.

    Each row of ``rates`` has one term: ``absent``, the rates of a term that a source lacks, for all sources
    of the language in order, and ``held``, the numbers and rates of the sources that hold it. A task adds up
    all its terms before it hands on one row per pair.
    """
    def run(batches):
        sums: dict = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                at = np.flatnonzero(langs == lang)
                absent = np.array(batch.column("absent")[int(at[0])].as_py(), np.int64)
                total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
                step = max(1, CELLS // len(absent) ** 2)
                for i in range(0, len(at), step):
                    held = batch.column("held").take(pa.array(at[i:i + step]))
                    rows = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
                    number, rate = (f.to_numpy() for f in held.flatten().flatten())
                    block = np.tile(absent, (len(held), 1))
                    block[rows, number] = rate
                    for a in range(len(absent)):
                        total[a] += np.abs(block - block[:, a:a + 1]).sum(0)
        for lang, total in sums.items():
            a, b = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch([pa.array([lang] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(total.ravel())],
                                  ["lang", "a", "b", "value"])
    return (rates.mapInArrow(run, "lang string, a long, b long, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def compare_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each language and source of ``docs``.

    Part ``pair`` has every other source of the language with the summed difference of term rates, farthest
    first. Part ``term`` has the ``top_terms`` terms that the source uses most above its language. Equal
    values rank by the item's UTF-8 bytes. Null texts, languages and sources are empty ones; a source without
    any kept term is compared all the same. Repeated rows count again. Other columns are not read.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = materialize(term_counts(docs), "term-counts")
    terms = (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
             .where(F.col("docs") >= min_docs).drop("docs"))
    kept = materialize(counts.join(terms, ["lang", "term"]), "kept-terms")

    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_words"), F.count_distinct("term").alias("terms"))
    words = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = (docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", zero("words"), zero("lang_words"), zero("terms"))
              .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    groups = materialize(groups, "source-words")

    rates = kept.join(groups, ["lang", "source"]).withColumn("rate", _rate("n", "words", "terms"))
    above = rates.withColumn("value", F.col("rate") - _rate("lang_n", "lang_words", "terms")).where("value > 0")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.withColumn("rank", F.row_number().over(by_value)).select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    top = ranked(above.select("lang", "source", F.col("term").cast("string").alias("item"), "value"), "term")

    absent = (groups.where("terms > 0").groupBy("lang")
              .agg(F.sort_array(F.collect_list(F.struct("number", _rate(F.lit(0), "words", "terms").alias("rate")))).alias("all"))
              .select("lang", F.col("all.rate").alias("absent")))
    held = rates.groupBy("lang", "term").agg(F.collect_list(F.struct(F.col("number").cast("long"), "rate")).alias("held"))
    distances = _distances(held.join(absent, "lang").select("lang", "absent", "held"))
    one = groups.select("lang", "source", F.col("number").alias("a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    pairs = (one.join(other, "lang").where("a <> b").join(distances, ["lang", "a", "b"], "left")
             .select("lang", "source", "item", zero("value")))
    return ranked(pairs, "pair").unionAll(top.where(F.col("rank") <= top_terms))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the documents table differ in their words."""
    return compare_sources(table(spark, folder, "documents"))


#: What :func:`audit_sources` returns, in DuckDB.
SOURCE_DIFFERENCES_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
  FROM documents),
words AS (
  SELECT d, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT d) >= 30),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
langs AS (SELECT lang, sum(n) AS words, count(*) AS terms FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
totals AS (SELECT lang, source, coalesce((SELECT sum(n) FROM counts c WHERE c.lang = g.lang AND c.source = g.source), 0) AS words
           FROM groups g),
rates AS (
  SELECT t.lang, t.source, k.term, coalesce(c.n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 5)) // (t.words + 5 * l.terms) AS p,
         1 + (1000000000::HUGEINT * (k.n + 5)) // (l.words + 5 * l.terms) AS q
  FROM totals t JOIN langs l USING (lang) JOIN kept k USING (lang)
  LEFT JOIN counts c ON c.lang = t.lang AND c.source = t.source AND c.term = k.term),
pairs AS (
  SELECT a.lang, a.source, b.source AS item,
         coalesce((SELECT sum(abs(x.p - y.p)) FROM rates x JOIN rates y ON x.lang = y.lang AND x.term = y.term
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source),
parts AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL SELECT lang, source, 'term', term, p - q FROM rates WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50"""
