"""Long windows, put together from two parts, against plain loops over each symbol."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tidemark.operators.series import Blocked
from tidemark.operators.signals import zscore_reversion

NAMES = ["total", "count", "mean", "deviation", "highest", "lowest", "before"]


def expected(values, i, n):
    """What the columns of one row should hold."""
    last = [v for v in values[max(0, i - n + 1):i + 1] if v is not None]
    before = [v for v in values[max(0, i - n):i] if v is not None]
    return [sum(last) if last else None, len(last), statistics.fmean(last) if last else None, statistics.stdev(last) if len(last) > 1 else None,
            max(last, default=None), min(last, default=None), max(before, default=None)]


@pytest.mark.parametrize("n,block", [(65, 70), (65, 1000), (100, 100), (300, 451), (2000, 5000)])
def test_long_windows_match_loops(spark, n, block):
    rng = random.Random(n)
    series = {"a": [round(rng.uniform(1, 9), 3) if rng.random() > 0.1 else None for _ in range(700)], "b": [5.5] * 130, "c": [1.25]}
    rows = [(k, i + 1, v) for k, values in series.items() for i, v in enumerate(values)]
    b = Blocked(spark.createDataFrame(rows, "k string, rn long, v double"), ["k"], halo=min(n, block), block_rows=block)
    columns = [b.total("v", n), b.count("v", n), b.mean("v", n), b.deviation("v", n), b.highest("v", n), b.lowest("v", n), b.highest("v", n, gap=1)]
    got = b.finish(b.select("*", *(c.alias(name) for c, name in zip(columns, NAMES)))).collect()
    assert len(got) == len(rows)
    for r in got:
        for name, want in zip(NAMES, expected(series[r.k], r.rn - 1, n)):
            assert r[name] == (want if want is None else pytest.approx(want, rel=1e-9, abs=1e-9)), (name, r.k, r.rn)


def test_exact_totals_of_whole_numbers(spark):
    d = spark.range(1, 5001).select(F.lit("a").alias("k"), F.col("id").alias("rn"), (F.col("id") * 10**12).alias("v"))
    b = Blocked(d, ["k"], halo=999, block_rows=1024)
    got = b.finish(b.select("*", b.total("v", 1000).alias("t"))).where("rn >= 1000").selectExpr("max(abs(t - 1000 * v + 499500 * 1000000000000))").first()[0]
    assert got == 0


def test_a_window_is_worked_out_once_however_often_a_rule_uses_it(spark):
    b = Blocked(spark.createDataFrame([("a", 1, 100)], "k string, rn long, p long"), ["k"], halo=4)
    signals = b.select("rn", *(zscore_reversion(b, 5, k, "p").alias(f"s{i}") for i, k in enumerate((1.0, 1.5, 2.0))))
    # The sum of the prices and that of their squares.
    assert signals._jdf.queryExecution().analyzed().toString().count("windowspecdefinition(") == 2
