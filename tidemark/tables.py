"""Access to the Parquet tables a job reads, by name, from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("instruments", "ticks", "daily_closes", "accounts", "order_audit",
          "vendor_quotes", "portfolio_docs")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. Filters and projections applied later are
    pushed into the scan by the optimizer."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
