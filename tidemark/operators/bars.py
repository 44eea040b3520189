"""Daily bars and latest prices from ticks.

Ticks are reduced per task before they are shuffled by symbol, so a busy symbol costs no
task more than its share of the input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null, utc_date, valid_price
from tidemark.operators.series import once_per_seq


def last_prices(ticks: DataFrame) -> DataFrame:
    """``symbol, last_price``: the latest usable price by (ts, seq). Replays are exact
    copies and change nothing."""
    return ticks.where(valid_price("price")).groupBy("symbol").agg(
        F.max_by("price", F.struct("ts", "seq")).alias("last_price"))


def daily_bars(ticks: DataFrame) -> DataFrame:
    """One row per symbol and UTC date with a usable price: ``symbol, trade_date, open,
    high, low, close, volume, n``. Ticks count once per ``seq``; volumes that are NULL or
    NaN are left out, and ``volume`` is NULL where none is left."""
    t = once_per_seq(ticks.where(valid_price("price")).select("symbol", "ts", "seq", "price", nan_to_null("volume").alias("volume")))
    at = F.struct("ts", "seq")
    return t.groupBy("symbol", utc_date("ts").alias("trade_date")).agg(
        F.min_by("price", at).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", at).alias("close"), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n"))
