"""Exact small cases: hand-worked inputs with known outputs, including odd rows
(replays, ties, gaps, zeros, NULLs, unparseable bodies)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.tables import at, data_folder, tick_rows
from tidemark.operators import portfolio as pf
from tidemark.operators import risk
from tidemark.operators.adjusting import adjust_closes
from tidemark.plans import  portfolios, ticks


def by_seq(df, *cols):
    return [tuple(r) for r in df.orderBy("seq").select(*cols).collect()]


def test_zscore_reversion_small_case(spark):
    d = data_folder(spark, ticks=tick_rows("AAA", [100, 100, 100, 100, 100, 95, 105]))
    rows = by_seq(ticks.zscore_reversion(spark, d, n=5, k=1.0), "signal", "z")
    assert [r[0] for r in rows] == [0, 0, 0, 0, 0, 1, -1]
    assert rows[5][1] == pytest.approx(-2.0)
    assert rows[6][1] == pytest.approx(1.581139, abs=1e-6)


def test_channel_breakout_small_case(spark):
    d = data_folder(spark, ticks=tick_rows("AAA", [10, 11, 12, 13, 12, 14, 9]))
    assert [r[0] for r in by_seq(ticks.channel_breakout(spark, d, n=3), "signal")] == [0, 0, 0, 1, 0, 1, -1]


def test_symbols_interleaved_ties_and_replays(spark):
    # Two symbols interleaved in storage, two ticks of A sharing a timestamp (seq breaks
    # the tie) and one replayed row stored twice.
    a = tick_rows("A", [10, 11, 12, 13, 12, 14, 9], start_seq=1)
    b = tick_rows("B", [50, 49, 48, 47, 48, 46, 51], start_seq=100)
    a[3] = ("A", a[2][1], a[3][2], a[3][3], 1.0, a[3][5])
    rows = [r for pair in zip(b, a) for r in pair] + [a[4]]
    d = data_folder(spark, ticks=rows)
    out = ticks.channel_breakout(spark, d, n=3)
    assert out.count() == 14
    got = {(r.symbol, r.seq): r.signal for r in out.collect()}
    assert [got[("A", s)] for s in range(1, 8)] == [0, 0, 0, 1, 0, 1, -1]
    assert [got[("B", s)] for s in range(100, 107)] == [0, 0, 0, -1, 0, -1, 1]


def test_bad_prices_are_skipped_by_series_jobs(spark):
    # NULL, zero and NaN prices are not ticks of the series; the rule sees 10..13.
    rows = tick_rows("A", [10, None, 11, 0.0, 12, float("nan"), 13])
    d = data_folder(spark, ticks=rows)
    out = ticks.momentum_signal(spark, d, window=3)
    assert [r.seq for r in out.orderBy("seq").collect()] == [1, 3, 5, 7]


def _audit_row(log_seq, order_id, event, action="BUY", qty=60.0, price=12.5, symbol="AAA", account=1):
    return (log_seq, order_id, account, event, at(log_seq), at(0), "zscore_reversion", symbol, action, qty, price,
            None)


def _doc(i, body):
    return (i, at(0), json.dumps(body) if not isinstance(body, str) else body)


def test_portfolio_values_and_listing(spark):
    # A portfolio tree made up for the test, with an empty, a deep and an unparseable document.
    root = {"name": "Root", "owner": "o1",
            "positions": [{"symbol": "ZED", "quantity": 40, "price": 12.5},
                          {"symbol": "YAM", "quantity": 8, "price": 31.25}],
            "sub_portfolios": [{"name": "Child", "positions": [{"symbol": "XIO", "quantity": 30, "price": 4.2}]},
                               {"name": "Empty", "sub_portfolios": []},
                               {"name": "Deep", "sub_portfolios": [{"name": "Leaf", "positions": [
                                   {"symbol": "X", "quantity": 1, "price": None}]}]}]}
    docs = [_doc(1, root), _doc(2, "{not json"), _doc(3, {"name": "Lonely"})]
    d = data_folder(spark, portfolio_docs=docs)
    v = {(r.doc_id, tuple(r.path)): (r.own_value, r.total_value) for r in portfolios.portfolio_value(spark, d).collect()}
    assert v[(1, ())] == pytest.approx((750.0, 876.0))
    assert v[(1, (0,))] == pytest.approx((126.0, 126.0))
    assert v[(1, (1,))] == (0.0, 0.0)
    assert v[(1, (2, 0))] == (0.0, 0.0)
    assert v[(3, ())] == (0.0, 0.0)
    assert (2, ()) not in v
    listing = portfolios.portfolio_tree_listing(spark, d).where("doc_id = 1").orderBy("position").collect()
    assert [(tuple(r.path), r.depth) for r in listing] == [((), 0), ((0,), 1), ((1,), 1), ((2,), 1), ((2, 0), 2)]
    nodes = {tuple(r.path): r for r in portfolios.portfolio_tree_load(spark, d).where("doc_id = 1").collect()}
    assert nodes[()].owner == "o1" and nodes[(0,)].owner is None
    assert (nodes[()].n_positions, nodes[()].n_children) == (2, 3)
    flat = portfolios.flatten_positions(spark, d).where("doc_id = 1")
    assert flat.where(F.size("path") == 0).count() == 4
    assert flat.where(F.col("path") == F.array(F.lit(2))).count() == 1


def test_node_risk_arithmetic(spark):
    nodes = spark.createDataFrame([(1, [], "P"), (1, [0], "Empty")], "doc_id long, path array<int>, name string")
    held = spark.createDataFrame(
        [(1, [], 0, "A", 300.0, 0.02, -0.4), (1, [], 1, "B", 100.0, 0.06, -0.1)],
        "doc_id long, path array<int>, ordinal int, symbol string, value double, volatility double, drawdown double")
    got = {tuple(r.path): r for r in pf.direct_risk(nodes, held).collect()}
    assert got[()].total_value == pytest.approx(400.0)
    assert got[()].aggregate_volatility == pytest.approx(0.03, abs=1e-12)
    assert got[()].max_drawdown == pytest.approx(-0.4)
    assert (got[(0,)].total_value, got[(0,)].aggregate_volatility, got[(0,)].max_drawdown) == (0.0, 0.0, 0.0)
    report = pf.nested_report(pf.direct_risk(nodes, held), held, 1).collect()
    doc = json.loads(report[0].report)
    assert doc["name"] == "P" and [c["name"] for c in doc["sub_portfolios"]] == ["Empty"]
    assert [p["symbol"] for p in doc["positions"]] == ["A", "B"]


def test_prices_below_a_cent(spark):
    d = data_folder(spark, ticks=tick_rows("AAA", [100.001, 100.004, 100.001]))
    assert by_seq(ticks.mean_reversion_signal(spark, d, decimals=3), "signal") == [(0,), (-1,), (1,)]
    with pytest.raises(Exception, match="more than 2 decimals"):
        ticks.mean_reversion_signal(spark, d).collect()


def test_quantile_of_a_value_that_fills_most_of_a_key(spark):
    # 90 zeros, -10 to -1: rank 0.05 * 99 = 4.95 lies between -6 and -5.
    values = spark.createDataFrame([("A", 0.0)] * 90 + [("A", -float(k)) for k in range(1, 11)] + [("B", 2.0)], "symbol string, ret double")
    got = {r.symbol: r["var"] for r in risk.exact_quantile(values, ["symbol"], "ret", 0.05).collect()}
    assert got == {"A": pytest.approx(-5.05), "B": 2.0}


def test_closes_adjusted_for_a_split_and_a_dividend(spark):
    """A dividend of 1 on a close of 10 and a split on a day without trading; events outside
    the closes change nothing."""
    day = lambda k: dt.date(2024, 1, k)
    closes = spark.createDataFrame([("A", day(k), p) for k, p in ((2, 20.0), (3, 10.0), (4, 9.0), (8, 3.0), (9, None))], "ticker string, trade_date date, close double")
    splits = spark.createDataFrame([("A", day(6), 3), ("A", day(1), 7), ("A", day(20), 5), ("B", day(3), 2)], "ticker string, date date, ratio int")
    dividends = spark.createDataFrame([("A", day(4), 1.0), ("A", day(1), 1.0)], "ticker string, date date, amount double")
    got = [r.adj_close for r in adjust_closes(closes, splits, dividends).orderBy("trade_date").collect()]
    assert got[:4] == pytest.approx([6.0, 3.0, 3.0, 3.0]) and got[4:] == [None]


def test_deep_portfolio_tree(spark):
    body = {"name": "leaf", "positions": [{"symbol": "A", "quantity": 2, "price": 3}]}
    for depth in range(24, -1, -1):
        body = {"name": f"level {depth}", "sub_portfolios": [7, body]}
    d = data_folder(spark, portfolio_docs=[(1, at(0), json.dumps(body))])
    nodes = portfolios.portfolio_tree_load(spark, d).collect()
    assert len(nodes) == 26 and max(r.depth for r in nodes) == 25
    held = portfolios.portfolio_holdings(spark, d).collect()
    assert [(list(r.path), r.value) for r in held] == [([1] * 25, 6.0)]
