"""Spark-native sales analytics: incremental order ingestion, a sales fact, marts and KPIs.

The package is organised by role:

* ``sources``   -- reading export tables and order CSV files, and the Parquet warehouse layout.
* ``functions`` -- column expressions shared by the operators (money, months, shares, keywords).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks: staging, keys, fact, marts,
  metrics, data quality, audits and question routing.
* ``plans``     -- jobs that read a folder of tables or a warehouse, run operators and write results.
* ``streaming`` -- the folder poller as a Structured Streaming query, plus its live marts.
"""

__version__ = "0.1.0"
