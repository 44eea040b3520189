"""The tick backtest report: what it stores, and the quantile it reads from stored returns."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pytest

from tests.tables import data_folder, tick_rows
from tidemark.operators import risk
from tidemark.plans import backtests


def _stored(spark) -> int:
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    return sum(f.stat().st_size for f in folder.glob("rdd-*/*"))


def test_report_keeps_no_second_copy_of_the_ticks(spark, tmp_path):
    draw = random.Random(5)
    d = data_folder(spark, ticks=tick_rows("AAA", [round(draw.uniform(50, 60), 2) for _ in range(4000)]))
    before = _stored(spark)
    rows = backtests.tick_backtest_report(spark, d, str(tmp_path)).collect()
    assert {r.strategy for r in rows} == {"mean_reversion", "momentum"}
    assert spark.read.parquet(f"{tmp_path}/equity_curve").count() == 8000
    assert _stored(spark) - before < 4000 * 100


@pytest.mark.parametrize("q", [0.0, 0.05, 0.5, 0.93, 1.0])
def test_quantile_of_stored_values(spark, q):
    draw = random.Random(7)
    keys = {"A": [draw.gauss(0, 1) for _ in range(501)], "B": [0.0] * 60 + [-0.0] * 5 + [draw.uniform(-3, 1) for _ in range(40)],
            "C": [-5e-324, 1e300, -2.0, 7.0], "D": [3.0], "E": [5.0 + k / 1000 for k in range(200)]}
    values = spark.createDataFrame([(k, v) for k, vs in keys.items() for v in [*vs, None, math.nan]], "symbol string, ret double")
    got = {r.symbol: r["var"] for r in risk.exact_quantile(values, ["symbol"], "ret", q, stored=True).collect()}
    for k, vs in keys.items():
        at = q * (len(vs) - 1)
        low, high = sorted(vs)[math.floor(at)], sorted(vs)[math.ceil(at)]
        assert got.pop(k) == pytest.approx(low + (at - math.floor(at)) * (high - low), rel=1e-12), k
    assert not got


def test_report_sums_up_the_stored_curve_without_sorting_it(spark, tmp_path):
    ticks = tick_rows("AAA", [50.0, None, 51.0, 49.5, 49.5, math.nan, 52.25, 50.0, 50.75, -1.0]) + tick_rows("BBB", [7.0], start_seq=100)
    ticks += ticks[3:5] + [(None, *ticks[0][1:2], 200, *ticks[0][3:])]
    report = backtests.tick_backtest_report(spark, data_folder(spark, ticks=ticks), str(tmp_path))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "order_ledger" not in plan
    curve, orders = {}, spark.read.parquet(f"{tmp_path}/order_ledger").collect()
    for r in sorted(spark.read.parquet(f"{tmp_path}/equity_curve").collect(), key=lambda r: (r.ts, r.seq)):
        curve[r.strategy, r.symbol] = r
    rows = report.collect()
    assert {(r.strategy, r.symbol) for r in rows} == set(curve) == {(s, x) for s in ("mean_reversion", "momentum") for x in ("AAA", "BBB")}
    for r in rows:
        last = curve[r.strategy, r.symbol]
        assert (r.final_position, r.final_cash) == (last.position, last.cash)
        assert r.total_return == pytest.approx(last.v - 1, abs=1e-12)
        assert r.trades == sum((o.strategy, o.symbol) == (r.strategy, r.symbol) for o in orders)
