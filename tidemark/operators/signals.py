"""Trading signal rules: +1 buy, -1 sell, 0 nothing.

Comparisons of a price with a mean or a z-score threshold are done in exact integer
units (see :func:`tidemark.functions.columns.units`), so a tie such as ``z == -2``
fires exactly as the rule states.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.columns import col
from tidemark.operators.indicators import price_channel, window_moments
from tidemark.operators.series import Blocked


def _sign(buy: Column, sell: Column) -> Column:
    return F.when(buy, F.lit(1)).when(sell, F.lit(-1)).otherwise(F.lit(0))


def compare_sign(lhs: Column, rhs: Column, *, below_buys: bool) -> Column:
    """+1/-1 from comparing ``lhs`` with ``rhs``; NULL operands give 0."""
    if below_buys:
        return _sign(lhs < rhs, lhs > rhs)
    return _sign(lhs > rhs, lhs < rhs)


def mean_reversion(b: Blocked, n: int, p_units: str) -> Column:
    """Buy below, sell above the mean of the last up to ``n`` prices (current included)."""
    s = b.total(p_units, n)
    cnt = F.least(F.col(b.rn), F.lit(n))
    return compare_sign(cnt * col(p_units), s, below_buys=True)


def windowed_mean_trend(b: Blocked, n: int, p_units: str) -> Column:
    """Buy above, sell below the mean of the last ``n`` prices; 0 until the window fills."""
    s = b.total(p_units, n)
    sig = compare_sign(F.lit(n) * col(p_units), s, below_buys=False)
    return F.when(F.col(b.rn) >= n, sig).otherwise(F.lit(0))


def expanding_mean_rule(rn: str, p_units: str, running_sum: str, *, reversion: bool) -> Column:
    """Compare price with the mean of all prices so far (``running_sum / rn``).
    ``reversion`` buys below the mean; otherwise the rule follows the trend."""
    return compare_sign(F.col(rn) * col(p_units), col(running_sum), below_buys=reversion)


def momentum(b: Blocked, window: int, price: str = "price") -> Column:
    """Buy when price is above the price ``window - 1`` rows earlier, sell when below,
    from the key's ``window + 1``-th row on."""
    sig = compare_sign(col(price), b.lag(price, window - 1), below_buys=False)
    return F.when(F.col(b.rn) >= window + 1, sig).otherwise(F.lit(0))


def zscore_side(num: Column, disp: Column, k: float) -> Column:
    """+1 when z <= -k, -1 when z >= k, else 0, from the exact moments of a full window (see
    :func:`tidemark.operators.indicators.window_moments`); 0 where they are NULL.

    z <= -k  <=>  n*P - S < 0  and  (n*P - S)^2 >= k^2 (n*Q - S^2), all in integers."""
    if k <= 0:
        raise ValueError("k must be positive")
    above, below = Fraction(str(k)).as_integer_ratio()
    far = (disp > 0) & (F.lit(below**2) * num * num >= F.lit(above**2) * disp)
    return F.when(far, -F.signum(num).cast("int")).otherwise(F.lit(0))


def zscore_reversion(b: Blocked, n: int, k: float, p_units: str) -> Column:
    """Buy when z <= -k, sell when z >= k, z over the last ``n`` prices with population
    deviation; nothing on partial windows or a zero deviation."""
    num, disp, _ = window_moments(b, n, p_units)
    return F.when(F.col(b.rn) >= n, zscore_side(num, disp, k)).otherwise(F.lit(0))


def channel_breakout(b: Blocked, n: int, price: str = "price") -> tuple[Column, Column, Column]:
    """Buy above the high, sell below the low of the previous ``n`` rows; needs ``n``
    earlier rows. Returns (signal, high, low)."""
    high, low = price_channel(b, n, price)
    sig = _sign(col(price) > high, col(price) < low)
    return sig, high, low


def zscore_reason(signal: Column, z: Column, k: float) -> Column:
    """'MeanReversion z=-2.13 <= -2.0' for buys, '... >= 2.0' for sells, NULL otherwise."""
    lo, hi = f"{-float(k)}", f"{float(k)}"
    return (F.when(signal > 0, F.format_string(f"MeanReversion z=%.2f <= {lo}", z))
            .when(signal < 0, F.format_string(f"MeanReversion z=%.2f >= {hi}", z)))


def breakout_reason(signal: Column, high: Column, low: Column) -> Column:
    """'Breakout > 12.0000' for buys, 'Breakdown < 12.0000' for sells, NULL otherwise."""
    return (F.when(signal > 0, F.format_string("Breakout > %.4f", high))
            .when(signal < 0, F.format_string("Breakdown < %.4f", low)))


def short_message(signal: Column, symbol: Column, price: Column) -> Column:
    """'BUY AAPL at 150.00' / 'SELL AAPL at 150.00' for non-zero signals."""
    action = F.when(signal > 0, F.lit("BUY")).when(signal < 0, F.lit("SELL"))
    return F.format_string("%s %s at %.2f", action, symbol, price)
