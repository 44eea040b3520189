"""Exponential means by running sums against pandas, which goes row by row."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.tables import data_folder, tick_rows
from tidemark.operators.series import blocked
from tidemark.operators.exponential import exponential_mean
from tidemark.plans import ticks


@pytest.mark.parametrize("span", [1, 1.5, 12, 200])
def test_long_series_with_gaps(spark, span):
    """Long enough for the running sum to start anew many times, with single gaps and long ones."""
    rng = random.Random(8)
    values = [None if rng.random() < 0.1 or 3000 <= k < 9000 else rng.uniform(1, 1000) for k in range(12_000)]
    series = {"a": [None, None] + values, "b": [7.7] * 500, "c": [None, None]}
    rows = [(k, i, v) for k, own in series.items() for i, v in enumerate(own)]
    got = exponential_mean(spark.createDataFrame(rows, "k string, i long, v double"), ["k"], "i", "v", span, "y").orderBy("k", "i").toPandas()
    for k, own in series.items():
        want = pd.Series(own, dtype="float64").ewm(span=span, adjust=False).mean()
        pd.testing.assert_series_equal(got[got.k == k].y.reset_index(drop=True), want, check_names=False, rtol=1e-9)
    assert set(got[got.k == "b"].y) == {7.7}


def test_busy_symbol_in_blocks_equals_one_series(spark):
    rng = random.Random(2)
    price = pd.Series([round(rng.uniform(90, 110), 2) for _ in range(4000)])
    folder = data_folder(spark, ticks=tick_rows("A", price.tolist()))
    line = price.ewm(span=12, adjust=False).mean() - price.ewm(span=26, adjust=False).mean()
    spark.conf.set("tidemark.series.blockRows", "900")
    try:
        ema = ticks.tick_ema(spark, folder).orderBy("seq").toPandas().ema
        macd = ticks.tick_macd(spark, folder).orderBy("seq").toPandas()
        parts = ticks.tick_ema(spark, folder)
        assert "Python" not in parts._jdf.queryExecution().toString() and parts.where(F.col("ema").isNull()).isEmpty()
    finally:
        spark.conf.unset("tidemark.series.blockRows")
    for got, want in ((ema, price.ewm(span=12, adjust=False).mean()), (macd.line, line), (macd.signal_line, line.ewm(span=9, adjust=False).mean())):
        assert (got - want).abs().max() < 1e-8


def test_a_busy_symbol_is_spread_over_blocks(spark):
    """A task sorts its blocks several times, so a block holds a small part of a busy symbol."""
    series = spark.range(1, 1_000_001).selectExpr("'a' AS symbol", "id AS rn")
    sizes = [r["count"] for r in blocked(series, halo=700).df.groupBy("_blk").count().collect()]
    assert len(sizes) >= 4 and max(sizes) <= 250_700
