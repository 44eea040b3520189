"""Indicators over ordered series.

Tick indicators are columns over a :class:`~tidemark.operators.series.Blocked` view,
so several of them share one shuffle and sort. Tick series hold only valid prices, so
"the window is full" is simply ``rn >= n``. Daily indicators use per-ticker windows
over series whose missing closes still count as rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import col, safe_div
from tidemark.operators.series import Blocked, daily_window

SQRT_252 = math.sqrt(252.0)


# ---------------------------------------------------------------- tick series
def simple_return(b: Blocked, price: str = "price") -> Column:
    """price / previous price - 1; NULL on a key's first row."""
    return safe_div(col(price), b.lag(price)) - F.lit(1.0)


def price_change(b: Blocked, price: str = "price", k: int = 1) -> Column:
    """price minus the price ``k`` rows earlier; NULL while fewer than k rows precede."""
    return col(price) - b.lag(price, k)


def sma(b: Blocked, n: int, price: str = "price", full: bool = True) -> Column:
    """Mean of the last ``n`` prices, current included. With ``full`` it is NULL until
    ``n`` rows exist; otherwise it is the mean of up to ``n`` rows."""
    m = b.mean(price, n)
    return F.when(F.col(b.rn) >= n, m) if full else m


def rolling_std(b: Blocked, n: int, price: str = "price") -> Column:
    """Sample standard deviation of the last ``n`` prices; NULL until ``n`` rows exist."""
    return F.when(F.col(b.rn) >= n, b.deviation(price, n))


def window_moments(b: Blocked, n: int, p_units: str) -> tuple[Column, Column, Column]:
    """Exact integer moments of the last ``n`` prices in units: (n*P - S, n*Q - S^2, S)
    with S the sum and Q the sum of squares."""
    s = b.total(p_units, n)
    q = b.total(col(p_units) * col(p_units), n)
    num = F.lit(n) * col(p_units) - s
    disp = F.lit(n) * q - s * s
    return num, disp, s


def rolling_zscore(b: Blocked, n: int, p_units: str) -> Column:
    """(price - mean) / population deviation over the last ``n`` prices.

    Equal to (n*P - S) / sqrt(n*Q - S^2) in exact integers; NULL on the first n-1 rows
    and when the deviation is 0."""
    num, disp, _ = window_moments(b, n, p_units)
    return F.when((F.col(b.rn) >= n) & (disp > 0), num / F.sqrt(disp.cast("double")))


def price_channel(b: Blocked, n: int, price: str = "price") -> tuple[Column, Column]:
    """Highest and lowest of the ``n`` rows before the current one (current excluded);
    NULL until ``n`` earlier rows exist."""
    ready = F.col(b.rn) > n
    return F.when(ready, b.highest(price, n, gap=1)), F.when(ready, b.lowest(price, n, gap=1))


def full_count(b: Blocked, c: str, n: int) -> Column:
    """True when the last ``n`` rows all hold a non-NULL ``c``."""
    return b.count(c, n) == n


def rolling_volatility(b: Blocked, n: int, r: str = "ret") -> Column:
    """Sample deviation of the last ``n`` returns; NULL until ``n`` non-NULL returns exist."""
    return F.when(full_count(b, r, n), b.deviation(r, n))


def rolling_sharpe(b: Blocked, n: int, r: str = "ret", annualise: float = SQRT_252) -> Column:
    """mean / sample deviation of the last ``n`` returns, times ``annualise``; NULL until
    ``n`` non-NULL returns exist or when the deviation is 0."""
    ratio = safe_div(b.mean(r, n), b.deviation(r, n))
    return F.when(full_count(b, r, n), ratio * F.lit(annualise))


# ---------------------------------------------------------------- daily series
def daily_return(close: str = "close") -> Column:
    """close / previous close - 1 per ticker; NULL next to a missing close."""
    return safe_div(col(close), F.lag(col(close)).over(daily_window())) - F.lit(1.0)


def daily_full(c: str | Column, n: int) -> Column:
    """True when the last ``n`` rows of the ticker all hold a non-NULL value."""
    return F.count(col(c)).over(daily_window().rowsBetween(-(n - 1), 0)) == n


def daily_sma(close: str, n: int) -> Column:
    """Mean of the last ``n`` closes, NULL unless all ``n`` are present."""
    return F.when(daily_full(close, n), F.avg(col(close)).over(daily_window().rowsBetween(-(n - 1), 0)))


def daily_volatility(r: str | Column, n: int) -> Column:
    """Sample deviation of the last ``n`` returns, NULL unless all ``n`` are present."""
    return F.when(daily_full(r, n), F.stddev_samp(col(r)).over(daily_window().rowsBetween(-(n - 1), 0)))


def rsi_sums(close_units: str, n: int) -> tuple[Column, Column, Column]:
    """Sums of gains G and losses L of close changes over the last ``n`` rows, in exact
    units. A change involving a missing close, and the first row's, counts as 0.
    Returns (G, L, ready) where ready is true from the ticker's ``n``-th row."""
    w = daily_window()
    d = F.coalesce(col(close_units) - F.lag(col(close_units)).over(w), F.lit(0))
    frame = w.rowsBetween(-(n - 1), 0)
    gains = F.sum(F.greatest(d, F.lit(0))).over(frame)
    losses = F.sum(F.greatest(-d, F.lit(0))).over(frame)
    ready = F.row_number().over(w) >= n
    return gains, losses, ready
