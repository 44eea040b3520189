"""Backtests of one rule under many settings in a single pass over the ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import units
from tidemark.operators.indicators import window_moments
from tidemark.operators.series import blocked
from tidemark.operators.signals import zscore_side
from tidemark.operators.strategies import PRICE_SCALE


def sweep_zscore(series: DataFrame, windows: tuple[int, ...], thresholds: tuple[float, ...], qty: int,
                 decimals: int = PRICE_SCALE) -> DataFrame:
    """Z-score reversion per symbol of a tick series under every window and threshold.

    The windows' moments are columns of one pass; each tick then counts once per window, with
    the thresholds side by side, and is summed in its own task instead of being shuffled
    again. So the work of a tick stays a short piece of code, however many settings there
    are. Money is kept in whole price units, and settings that earn the same compare as
    equal."""
    b = blocked(series.select("symbol", "rn", units("price", decimals).alias("_p")), halo=max(windows) - 1)
    moments = []
    for w in windows:
        num, disp, _ = window_moments(b, w, "_p")
        moments.append(F.struct(F.lit(w).alias("window"), num.alias("num"), F.when(F.col("rn") >= w, disp).alias("disp")))
    ticks = b.finish(b.select("*", F.array(*moments).alias("moments"))).select("symbol", "rn", "_p", F.inline("moments"))
    sides = ticks.select("symbol", "rn", "_p", "window", *(zscore_side(F.col("num"), F.col("disp"), k).cast("long").alias(f"s{i}") for i, k in enumerate(thresholds)))
    sums = sides.groupBy("symbol", "window").agg(F.max_by("_p", "rn").alias("last"), *(
        F.struct(F.sum(F.abs(f"s{i}")).alias("trades"), F.sum(f"s{i}").alias("net"), F.sum(F.col(f"s{i}") * F.col("_p")).alias("spent")).alias(f"r{i}")
        for i in range(len(thresholds))))
    rows = sums.select("symbol", "window", "last", F.inline(F.array(*(
        F.struct(F.lit(float(k)).alias("k"), F.col(f"r{i}").alias("r")) for i, k in enumerate(thresholds)))))
    earned = (F.col("r.net") * F.col("last") - F.col("r.spent")) * qty
    order = Window.partitionBy("symbol").orderBy(F.desc("earned"), "window", "k")
    return rows.withColumn("earned", earned).select(
        "symbol", "window", "k", F.col("r.trades").alias("trades"), (F.col("r.net") * qty).cast("double").alias("position"),
        (F.col("earned") / F.lit(10.0**decimals)).alias("pnl"), (F.row_number().over(order) == 1).alias("best"))
