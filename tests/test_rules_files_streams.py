"""User rules against brute-force loops, file round trips, and streams against the
same rules applied in one pass, across a restart."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from tests.tables import at
from tidemark.operators.broker import trade_supplied_signals
from tidemark.operators.strategies import mean_reversion, momentum, signal_rows


def _walk(n, seed, start=100.0):
    rnd = random.Random(seed)
    p, out = start, []
    for _ in range(n):
        p = max(1.0, round(p + rnd.choice([-0.5, -0.25, 0, 0.25, 0.5]), 2))
        out.append(p)
    return out


class Tally:
    """A state that never forgets: the number of ticks so far."""

    def __init__(self):
        self.ticks = 0


def _every_seventh(state, price, ts):
    state.ticks += 1
    return state, [("BUY", float(state.ticks), "seventh")] if state.ticks % 7 == 0 else []


def _fills_loop(rows, cash0, fee, qty):
    """One pass in (date, ticker) order, the definition of shared-cash next-bar fills."""
    import math
    cash, held, out = cash0, {}, {}
    for date in sorted({r[2] for r in rows}):
        day = sorted((r for r in rows if r[2] == date), key=lambda r: r[1])
        for _, ticker, _, close, sig in day:
            if close is None or sig == 0:
                continue
            h = held.get(ticker, 0.0)
            if sig < 0:
                d = min(qty, h)
                held[ticker] = h - d
                cash += d * close * (1 - fee)
            else:
                unit = close * (1 + fee)
                d = max(min(qty, math.floor(cash / unit)), 0)
                held[ticker] = h + d
                cash -= d * unit
        value = sum(held.get(t, 0.0) * (c or 0.0) for _, t, _, c, _ in day)
        out[date] = (cash, value)
    return out


@pytest.mark.parametrize("cash0", [25.0, 1_000_000.0])
def test_shared_cash_fills_match_loop(spark, cash0):
    import datetime as dt
    from tidemark.operators.fills import shared_cash_fills
    rnd = random.Random(11)
    rows = []
    for day in range(40):
        for t in ("AA", "BB", "CC"):
            close = None if rnd.random() < 0.1 else round(rnd.uniform(5, 15), 2)
            rows.append(("run", t, dt.date(2020, 1, 1) + dt.timedelta(days=day), close, rnd.choice([-1, 0, 1, 1])))
    df = spark.createDataFrame(rows, "account string, ticker string, trade_date date, close double, trade_signal int")
    got = {r.trade_date: (r.cash, r.value) for r in shared_cash_fills(df, initial_cash=cash0, fee=0.0035,
                                                                      qty=2.0).collect()}
    want = _fills_loop(rows, cash0, 0.0035, 2.0)
    assert set(got) == set(want)
    for d in want:
        assert got[d][0] == pytest.approx(want[d][0], abs=1e-6)
        assert got[d][1] == pytest.approx(want[d][1], abs=1e-6)


def test_supplied_signals_trade_from_an_opening_position(spark):
    day = lambda n: dt.date(2024, 3, n)
    prices = spark.createDataFrame([(t, day(n), float(p)) for t in "ABCD" for n, p in enumerate([10, 12, 11, 15], 1)],
                                   "ticker string, trade_date date, close double")
    given = {"A": [-3, 1, 1, 0], "B": [1, 1, 1, 9], "C": [-1, -1, -1, 0], "D": [1, 1, 1]}
    signals = spark.createDataFrame([(t, day(n), float(s)) for t, own in given.items() for n, s in enumerate(own, 1)],
                                    "ticker string, trade_date date, signal double")
    got = {r.ticker: tuple(r)[1:] for r in trade_supplied_signals(prices, signals, cash=23.0, shares=2.0).collect()}
    # A sells at 12, buys at 11 and 15. B spends all its cash by the second purchase. C has two shares to sell.
    assert got["A"] == (True, 3.0, 9.0, 54.0, None, None)
    assert got["B"] == (True, 4.0, 0.0, 60.0, "insufficient cash", day(4))
    assert got["C"] == (True, 0.0, 46.0, 46.0, "insufficient shares", day(4))
    assert got["D"] == (False, None, None, None, None, None)
