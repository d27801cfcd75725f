"""Reading export tables and order CSV files; the Parquet warehouse the jobs maintain."""
