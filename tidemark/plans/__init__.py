"""End-to-end jobs, each a function of ``(spark, data_dir)`` over a folder of Parquet
tables. Each ``*_sql`` module beside a job module states the same results as DuckDB
SQL for the tests."""
