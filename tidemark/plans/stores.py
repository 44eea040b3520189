"""File jobs: tick CSV export and per-ticker close stores.

Each writes below ``out_dir`` (or a fresh folder under the session's shared
checkpoint folder) and returns what it wrote, read back, so the round trip is part
of the job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null
from tidemark.operators.bars import daily_bars
from tidemark.operators.series import once_per_seq
from tidemark.session import output_dir
from tidemark.sources import files
from tidemark.tables import read_table


def write_ticks_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ticks once per seq written as CSV files with header ``timestamp,symbol,price`` and
    ISO microsecond UTC times; returns the files read back."""
    folder = output_dir(spark, "write_ticks_csv", out_dir)
    t = once_per_seq(read_table(spark, data_dir, "ticks").select("symbol", "ts", "seq", "price"))
    files.write_ticks_csv(t, f"{folder}/ticks_csv")
    return files.read_ticks_csv(spark, f"{folder}/ticks_csv")


def write_price_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily closes (exact repeats once) written as a store with one partition per ticker
    holding trade_date and close; returns the store read back."""
    folder = output_dir(spark, "write_price_store", out_dir)
    d = read_table(spark, data_dir, "daily_closes").select("ticker", "trade_date", "close").dropDuplicates()
    files.write_price_store(d, f"{folder}/store")
    return files.read_partitioned_store(spark, f"{folder}/store")


def price_store_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The close store once per (ticker, trade_date), tickers normalised ('.' -> '-') and
    NaN closes as NULL, written back partitioned by ticker; returns the store read back."""
    folder = output_dir(spark, "price_store_ingest", out_dir)
    d = read_table(spark, data_dir, "daily_closes").select("ticker", "trade_date", "close") \
        .dropDuplicates(["ticker", "trade_date"])
    d = d.select(files.normalize_tickers("ticker").alias("ticker"), "trade_date", nan_to_null("close").alias("close"))
    files.write_price_store(d, f"{folder}/store")
    return files.read_partitioned_store(spark, f"{folder}/store")


def daily_bars_from_ticks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Open, high, low, close and volume per symbol and day. The closes are also written as
    a per-ticker store, which the daily strategies read."""
    folder = output_dir(spark, "daily_bars", out_dir)
    daily_bars(read_table(spark, data_dir, "ticks")).write.mode("overwrite").parquet(f"{folder}/bars")
    bars = spark.read.parquet(f"{folder}/bars")
    files.write_price_store(bars.select(F.col("symbol").alias("ticker"), "trade_date", "close"), f"{folder}/store")
    return bars
