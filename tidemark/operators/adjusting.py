"""Closes adjusted for splits and dividends, so that neither looks like a price move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.series import UNBOUNDED


def adjust_closes(closes: DataFrame, splits: DataFrame, dividends: DataFrame) -> DataFrame:
    """Add ``adj_close`` to ``closes`` (``ticker, trade_date, close``).

    ``splits`` (``ticker, date, ratio``, 3 for three new shares per old one) divide all
    earlier closes by their ratio; ``dividends`` (``ticker, date, amount``) multiply them by
    one less the amount's share of the last close before. Dates needn't be trading days.
    The last close stays as it is: what lies after it changes nothing. Nothing is rounded."""
    price = lambda df, ratio, amount: df.select("ticker", F.col("date").alias("trade_date"), F.lit(None).cast("double").alias("close"), ratio.alias("_ratio"), amount.alias("_amount"))
    none = F.lit(None).cast("double")
    rows = (closes.select("ticker", "trade_date", "close", none.alias("_ratio"), none.alias("_amount"), F.lit(1).alias("_kind"))
            .unionByName(price(splits, F.col("ratio").cast("double"), none).withColumn("_kind", F.lit(0)))
            .unionByName(price(dividends, none, F.col("amount").cast("double")).withColumn("_kind", F.lit(0))))
    # Events come before the close of their day. A ticker's days are bounded by the calendar.
    forward = Window.partitionBy("ticker").orderBy("trade_date", "_kind").rowsBetween(UNBOUNDED, -1)
    backward = Window.partitionBy("ticker").orderBy(F.desc("trade_date"), F.desc("_kind")).rowsBetween(UNBOUNDED, -1)
    last = F.last(F.when(F.col("close") > 0, F.col("close")), ignorenulls=True).over(forward)
    rows = rows.withColumn("_last", last).withColumn("_traded", F.count(F.when(F.col("_kind") == 1, 1)).over(backward) > 0)
    factor = F.when(F.col("_ratio").isNotNull(), 1 / F.col("_ratio")).when(F.col("_amount").isNotNull(), 1 - F.col("_amount") / F.col("_last"))
    rows = rows.withColumn("_factor", F.coalesce(F.when(F.col("_traded"), factor), F.lit(1.0)))
    later = F.coalesce(F.product("_factor").over(backward), F.lit(1.0))
    return rows.withColumn("adj_close", F.col("close") * later).where(F.col("_kind") == 1).select("ticker", "trade_date", "close", "adj_close")
