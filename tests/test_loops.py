"""Jobs without a SQL statement, checked against one-pass loops or their stated bounds."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics

import pandas as pd
import pytest

from tests.compare import duck
from tests.tables import data_folder
from tidemark.plans import daily, ticks, ticks_sql

START = dt.date(2020, 1, 1)


def _closes(seed, n, gaps=()):
    rnd = random.Random(seed)
    p, out = 100.0, []
    for i in range(n):
        p = round(max(1.0, p * (1 + rnd.gauss(0, 0.03))), 4)
        out.append(float("nan") if i in gaps else p)
    return out


def _rows(ticker, closes):
    return [(ticker, START + dt.timedelta(days=i), c) for i, c in enumerate(closes)]


def test_ema_and_macd_match_pandas(spark):
    a = _closes(1, 120, gaps={0, 1, 30, 31, 32, 70})
    b = _closes(2, 80, gaps={10})
    d = data_folder(spark, daily_closes=_rows("AAA", a) + _rows("BBB", b))
    ema = {(r.ticker, r.trade_date): r.ema for r in daily.ema(spark, d).collect()}
    macd = {(r.ticker, r.trade_date): (r.line, r.signal_line) for r in daily.macd(spark, d).collect()}
    for t, closes in (("AAA", a), ("BBB", b)):
        s = pd.Series(closes)
        want = s.ewm(span=12, adjust=False).mean()
        line = s.ewm(span=12, adjust=False).mean() - s.ewm(span=26, adjust=False).mean()
        sig = line.ewm(span=9, adjust=False).mean()
        for i in range(len(closes)):
            key = (t, START + dt.timedelta(days=i))
            for got, exp in ((ema[key], want[i]), (macd[key][0], line[i]), (macd[key][1], sig[i])):
                if pd.isna(exp):
                    assert got is None
                else:
                    assert got == pytest.approx(exp, rel=1e-9, abs=1e-9)


def _broker_loop(closes, cash0, qty=1.0, lookback=20):
    prices = [c for c in closes if c == c and c > 0]
    if len(prices) < 2:
        return None
    rets = [None] + [prices[i] / prices[i - 1] - 1 for i in range(1, len(prices))]
    sig = [0] * len(prices)
    for i in range(lookback, len(prices)):
        window = rets[i - lookback + 1:i + 1]
        vol = statistics.stdev(window)
        sig[i] = 1 if rets[i] > vol else -1 if rets[i] < -vol else 0
    cash, pos, last, breach = cash0, 0.0, prices[0], None
    for i in range(1, len(prices)):
        p = last = prices[i]
        if sig[i - 1] > 0:
            if qty * p > cash:
                breach = ("insufficient cash", i)
                break
            cash, pos = cash - qty * p, pos + qty
        elif sig[i - 1] < 0:
            if qty > pos:
                breach = ("insufficient shares", i)
                break
            cash, pos = cash + qty * p, pos - qty
    return pos, cash, cash + pos * last, breach


@pytest.mark.parametrize("cash0", [1_000_000.0, 150.0])
def test_strict_broker_matches_loop(spark, cash0):
    series = {"AAA": _closes(3, 90, gaps={5}), "BBB": _closes(4, 60), "CCC": _closes(5, 1)}
    rows = [r for t, c in series.items() for r in _rows(t, c)]
    d = data_folder(spark, daily_closes=rows)
    got = {r.ticker: r for r in daily.backtest_next_bar(spark, d, cash=cash0).collect()}
    assert "CCC" not in got
    for t in ("AAA", "BBB"):
        pos, cash, equity, breach = _broker_loop(series[t], cash0)
        r = got[t]
        assert (r.position, r.cash, r.equity) == pytest.approx((pos, cash, equity))
        assert r.breach == (breach[0] if breach else None)


def test_approximate_quantile_within_rank_bound(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {r.symbol: r.var_95 for r in ticks.value_at_risk_approx(spark, folder).collect()}
    con = duck(folder)
    rets = con.execute(ticks_sql._RETURNS + " SELECT symbol, ret FROM rr").fetchall()
    by_symbol: dict[str, list[float]] = {}
    for s, r in rets:
        by_symbol.setdefault(s, []).append(r)
    assert set(got) == set(by_symbol)
    for s, values in by_symbol.items():
        values.sort()
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == pytest.approx(got[s], rel=1e-12, abs=1e-15)]
        assert ranks, s
        assert min(abs(k - 0.05 * n) for k in ranks) <= 0.01 * n + 1, s


def test_signal_log_has_one_line_per_signal(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    log = ticks.signal_log(spark, folder).collect()
    signals = ticks.signals_to_orders(spark, folder).count()
    assert len(log) == signals
    for r in log[:50]:
        assert r.strategy == "zscore_reversion" and r.qty == 10.0
        assert r.symbol in r.line and r.action in r.line and f"{r.price:.2f}" in r.line
