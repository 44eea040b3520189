"""Jobs over the daily close store: panel alignment, indicators, signals, compounding,
distribution reports and the panel backtests.

A ticker's daily series is bounded by the store's fixed calendar, so per-ticker windows
are safe; the work spreads over tickers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import exact, safe_div
from tidemark.operators import exponential
from tidemark.operators import indicators as ind
from tidemark.operators.adjusting import adjust_closes
from tidemark.operators.broker import trade_next_bar, trade_supplied_signals
from tidemark.operators.exponential import exponential_mean
from tidemark.operators.fills import shared_cash_fills
from tidemark.operators.series import daily_series, daily_window, panel
from tidemark.session import materialize
from tidemark.tables import read_table


def _closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_closes")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_series(_closes(spark, data_dir))


# ------------------------------------------------------------------ store facts
def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, ticker count and trading-day count of the store."""
    return _closes(spark, data_dir).agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count_distinct("ticker").alias("tickers"), F.count_distinct("trade_date").alias("trading_days"))


def normalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct ticker beside its normal form, every '.' turned into '-'."""
    t = _closes(spark, data_dir).select("ticker").distinct()
    return t.select("ticker", F.translate("ticker", ".", "-").alias("normalized"))


def align_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker against every trade date, NULL where there is no close."""
    return panel(_closes(spark, data_dir), valid_only=False).select("ticker", "trade_date", "close")


def buy_and_hold_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """A buy for every ticker on the panel's first date, with its close that day."""
    p = panel(_closes(spark, data_dir), valid_only=False)
    first = p.agg(F.min("trade_date").alias("_d0"))
    return p.join(F.broadcast(first), F.col("trade_date") == F.col("_d0")).select(
        "ticker", "trade_date", F.lit(1).alias("signal"), "close")


def _held_from_start(spark: SparkSession, data_dir: str, cash: float) -> DataFrame:
    """Equal split of ``cash`` over all tickers, whole shares bought on the first date
    without fee: the cash left and the value of the holdings, per date."""
    p = panel(_closes(spark, data_dir))
    first = p.agg(F.min("trade_date").alias("_d0"), F.count_distinct("ticker").alias("_n"))
    alloc = p.join(F.broadcast(first), F.col("trade_date") == F.col("_d0")).where(F.col("close").isNotNull())
    alloc = alloc.select("ticker", F.floor(F.lit(cash) / F.col("_n") / F.col("close")).cast("double").alias("shares"),
                         "close")
    left = alloc.agg((F.lit(cash) - F.coalesce(F.sum(F.col("shares") * F.col("close")), F.lit(0.0))).alias("_cash"))
    held = p.join(alloc.select("ticker", "shares"), "ticker")
    value = held.groupBy("trade_date").agg(F.sum(F.col("shares") * F.coalesce("close", F.lit(0.0))).alias("_v"))
    dates = p.select("trade_date").distinct()
    out = dates.join(value, "trade_date", "left").crossJoin(F.broadcast(left))
    return out.select("trade_date", F.col("_cash").alias("cash"), F.coalesce("_v", F.lit(0.0)).alias("value"))


def buy_and_hold(spark: SparkSession, data_dir: str, cash: float = 1_000_000.0) -> DataFrame:
    """Equal split of ``cash`` over all tickers, bought on the first date and held: value
    of the holdings with the cash left, per date."""
    total = F.col("cash") + F.col("value")
    return _held_from_start(spark, data_dir, cash).select("trade_date", total.alias("value"), (total - F.lit(cash)).alias("cum_pnl"))


# ------------------------------------------------------------------ indicators
def ema(spark: SparkSession, data_dir: str, span: int = 12) -> DataFrame:
    """Per ticker, exponential mean of closes (no warm-up, holding over gaps)."""
    return exponential_mean(_series(spark, data_dir), ["ticker"], "trade_date", "close", span, "ema")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, MACD line and signal line of daily closes."""
    return exponential.macd(_series(spark, data_dir), ["ticker"], "trade_date", "close")


def macd_signal_rule(df: DataFrame) -> DataFrame:
    return df.withColumn("signal", F.when(F.col("line") > F.col("signal_line"), 1)
                         .when(F.col("line") < F.col("signal_line"), -1).otherwise(0))


def macd_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, +1 where the MACD line is above its signal line, -1 below."""
    return macd_signal_rule(macd(spark, data_dir))


def rsi_frame(series: DataFrame, n: int = 14, low: int = 30, high: int = 80) -> DataFrame:
    """RSI with simple n-row sums of gains and losses, plus crossing signals: buy when
    RSI falls below ``low`` from at or above it, sell when it rises above ``high``.
    Thresholds are tested exactly on the integer sums."""
    s = series.withColumn("_u", exact("close"))
    gains, losses, ready = ind.rsi_sums("_u", n)
    s = s.withColumn("_g", F.when(ready, gains)).withColumn("_l", F.when(ready, losses))
    tot = F.col("_g") + F.col("_l")
    s = s.withColumn("rsi", F.when(tot > 0, F.lit(100.0) * F.col("_g") / tot))
    below = F.when(tot > 0, F.lit(100) * F.col("_g") < F.lit(low) * tot)
    above = F.when(tot > 0, F.lit(100) * F.col("_g") > F.lit(high) * tot)
    s = s.withColumn("_below", below).withColumn("_above", above)
    w = daily_window()
    sig = (F.when(F.col("_below") & ~F.lag("_below").over(w), 1)
           .when(F.col("_above") & ~F.lag("_above").over(w), -1).otherwise(0))
    return s.withColumn("signal", F.coalesce(sig, F.lit(0))).drop("_u", "_g", "_l", "_below", "_above")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, 14-row RSI with simple means."""
    return rsi_frame(_series(spark, data_dir)).select("ticker", "trade_date", "close", "rsi")


def rsi_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, buy when RSI crosses below 30, sell when it crosses above 80."""
    return rsi_frame(_series(spark, data_dir)).select("ticker", "trade_date", "close", "rsi", "signal")


def ma_crossover_frame(series: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Fast and slow simple means (NULL unless full) and the level signal
    (+1 fast above slow, -1 below), compared exactly on integer sums."""
    w = daily_window()
    u = exact("close")
    s = series.withColumn("_u", u)
    sf = F.sum("_u").over(w.rowsBetween(-(fast - 1), 0))
    ss = F.sum("_u").over(w.rowsBetween(-(slow - 1), 0))
    ff, fs = ind.daily_full("close", fast), ind.daily_full("close", slow)
    s = s.withColumn("sma20", F.when(ff, F.avg("close").over(w.rowsBetween(-(fast - 1), 0))))
    s = s.withColumn("sma50", F.when(fs, F.avg("close").over(w.rowsBetween(-(slow - 1), 0))))
    lhs, rhs = F.lit(slow) * sf, F.lit(fast) * ss
    s = s.withColumn("signal", F.when(ff & fs & (lhs > rhs), 1).when(ff & fs & (lhs < rhs), -1).otherwise(0))
    return s.drop("_u")


def ma_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, +1 every day the 20-day mean is above the 50-day mean, -1 below."""
    return ma_crossover_frame(_series(spark, data_dir)).select(
        "ticker", "trade_date", "close", "sma20", "sma50", "signal")


def adjusted_signals(closes: DataFrame, splits: DataFrame, dividends: DataFrame) -> DataFrame:
    """Moving-average and RSI signals on closes adjusted for any splits and dividends (see
    :func:`tidemark.operators.adjusting.adjust_closes`), beside the closes as traded."""
    d = adjust_closes(closes, splits, dividends).withColumnRenamed("close", "raw_close").withColumn("close", F.col("adj_close"))
    d = ma_crossover_frame(d).withColumnRenamed("signal", "ma_signal")
    return rsi_frame(d).select("ticker", "trade_date", "raw_close", "adj_close", "ma_signal", F.col("signal").alias("rsi_signal"))


def breakout_frame(series: DataFrame, lookback: int = 20) -> DataFrame:
    """Volatility breakout: r = close/previous - 1 (NULL next to a missing close), vol =
    sample deviation of the last ``lookback`` returns (NULL unless all present);
    +1 if r > vol, -1 if r < -vol, else 0. Adds r, vol, signal and trade_signal (the
    previous row's signal, which trades at this row's close)."""
    if lookback <= 1:
        raise ValueError("lookback must exceed 1")
    s = series.withColumn("r", ind.daily_return())
    s = s.withColumn("vol", ind.daily_volatility("r", lookback))
    s = s.withColumn("signal", F.when(F.col("r") > F.col("vol"), 1)
                     .when(F.col("r") < -F.col("vol"), -1).otherwise(0))
    return s.withColumn("trade_signal", F.coalesce(F.lag("signal").over(daily_window()), F.lit(0)))


def volatility_breakout(spark: SparkSession, data_dir: str, lookback: int = 20) -> DataFrame:
    """Per ticker, buy when the daily return exceeds its volatility, sell below its negative."""
    return breakout_frame(_series(spark, data_dir), lookback).select("ticker", "trade_date", "close", "signal")


def next_bar_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility-breakout signals shifted one row: a signal trades at the next close."""
    return breakout_frame(_series(spark, data_dir)).select("ticker", "trade_date", "close", "signal", "trade_signal")


def signal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy and sell dates per ticker of the daily volatility-breakout strategy."""
    b = breakout_frame(_series(spark, data_dir)).where(F.col("signal") != 0)
    return b.select("ticker", "trade_date", F.when(F.col("signal") > 0, "BUY").otherwise("SELL").alias("action"))


# ------------------------------------------------------------------ compounding and distributions
def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, product of (1 + r) so far - 1, with r = 0 on the first row, next to
    a missing close and when infinite."""
    s = _series(spark, data_dir).withColumn("r", F.coalesce(ind.daily_return(), F.lit(0.0)))
    w = daily_window().rowsBetween(Window.unboundedPreceding, 0)
    return s.select("ticker", "trade_date", "close",
                    (F.product(F.lit(1.0) + F.col("r")).over(w) - F.lit(1.0)).alias("cum_return"))


def price_index(spark: SparkSession, data_dir: str, start: float = 100.0) -> DataFrame:
    """Per ticker, ``start * exp(running sum of log returns)`` over valid closes."""
    s = _series(spark, data_dir).where(F.col("close").isNotNull())
    w = daily_window()
    s = s.withColumn("x", F.log(F.col("close") / F.lag("close").over(w))).where(F.col("x").isNotNull())
    return s.select("ticker", "trade_date", "x",
                    (F.lit(start) * F.exp(F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)))).alias("index"))


def _valid_returns(spark: SparkSession, data_dir: str, first_zero: bool) -> DataFrame:
    s = _series(spark, data_dir).where(F.col("close").isNotNull())
    r = F.col("close") / F.lag("close").over(daily_window()) - F.lit(1.0)
    s = s.withColumn("r", F.coalesce(r, F.lit(0.0)) if first_zero else r)
    return s if first_zero else s.where(F.col("r").isNotNull())


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: total return, unannualised Sharpe, maximum drawdown, 5% VaR and
    expected shortfall of the close curve (missing closes dropped, first r = 0)."""
    s = _valid_returns(spark, data_dir, first_zero=True)
    w = daily_window().rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("v", F.product(F.lit(1.0) + F.col("r")).over(w))
    s = s.withColumn("dd", safe_div(F.max("v").over(w) - F.col("v"), F.max("v").over(w)))
    var = s.groupBy("ticker").agg(F.percentile("r", 0.05).alias("var_95"))
    s = s.join(var, "ticker")
    return s.groupBy("ticker").agg(
        (F.max_by("v", "trade_date") - F.lit(1.0)).alias("total_return"),
        safe_div(F.avg("r"), F.stddev_samp("r")).alias("sharpe"),
        F.max("dd").alias("max_drawdown"),
        F.first("var_95").alias("var_95"),
        F.avg(F.when(F.col("r") <= F.col("var_95"), F.col("r"))).alias("es_95"))


def return_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Per ticker, density histogram of daily returns in ``bins`` equal-width bins from
    the minimum to the maximum return (widened by 0.5 each way when they are equal);
    empty bins are listed with count 0."""
    r = _valid_returns(spark, data_dir, first_zero=False)
    rng = r.groupBy("ticker").agg(F.min("r").alias("_lo0"), F.max("r").alias("_hi0"), F.count("r").alias("_n"))
    same = F.col("_lo0") == F.col("_hi0")
    rng = rng.select("ticker", "_n", F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                     F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    b = r.join(rng, "ticker").select(
        "ticker", F.least(F.floor((F.col("r") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins)).alias("bin"))
    counts = b.groupBy("ticker", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["ticker", "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    return out.select("ticker", "bin",
                      (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
                      (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
                      "count", (F.col("count") / (F.col("_n") * F.col("_w"))).alias("density"))


# ------------------------------------------------------------------ backtests
def backtest_next_bar(spark: SparkSession, data_dir: str, cash: float = 1_000_000.0, qty: float = 1.0) -> DataFrame:
    """Per ticker, trade ``qty`` on the previous day's volatility-breakout signal under a
    strict broker (no short sales, no negative cash); a breach stops the ticker."""
    s = _series(spark, data_dir).where(F.col("close").isNotNull())
    return trade_next_bar(breakout_frame(s), cash, qty=qty)


def falling_close_signals(prices: DataFrame) -> DataFrame:
    """Example of signals from outside: the previous close less the close, so a fall buys.
    Tickers that were listed after the first date lack the signal of their last row."""
    w = daily_window()
    first = prices.agg(F.min("trade_date").alias("_d0"))
    s = prices.select("ticker", "trade_date", F.coalesce(F.lag("close").over(w) - F.col("close"), F.lit(0.0)).alias("signal"),
                      F.min("trade_date").over(Window.partitionBy("ticker")).alias("_from"), F.lead("trade_date").over(w).alias("_next"))
    late = s.crossJoin(F.broadcast(first)).where((F.col("_from") == F.col("_d0")) | F.col("_next").isNotNull())
    return late.select("ticker", "trade_date", "signal")


def backtest_supplied_signals(spark: SparkSession, data_dir: str,
                              signals: Callable[[DataFrame], DataFrame] = falling_close_signals,
                              cash: float = 1_000.0, shares: float = 30.0) -> DataFrame:
    """Trade one share on signals from outside at the next close, from an opening position.
    ``signals`` gives (ticker, trade_date, signal) for the valid closes, from a table or a
    calculation. Tickers whose signals don't match their prices date by date don't trade."""
    prices = _series(spark, data_dir).where(F.col("close").isNotNull()).select("ticker", "trade_date", "close")
    return trade_supplied_signals(prices, signals(prices), cash, shares)


def constrained_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility-breakout signals on all tickers filled next day from one 1,000,000
    cash pool with a 0.35% fee; cash, holdings value, total and PnL per date."""
    p = breakout_frame(panel(_closes(spark, data_dir)))
    rows = p.select(F.lit("volatility_breakout").alias("account"), "ticker", "trade_date", "close", "trade_signal")
    return shared_cash_fills(materialize(rows)).select("trade_date", "cash", "value", "total", "cum_pnl")


def panel_strategy_comparison(spark: SparkSession, data_dir: str, cash: float = 1_000_000.0,
                              fee: float = 0.0035) -> DataFrame:
    """Moving-average crossover, MACD, RSI and volatility breakout, each filled next day
    from its own shared cash pool with fees, beside buy-and-hold, per date:
    strategy, trade_date, cash, value, total, cum_pnl."""
    p = panel(_closes(spark, data_dir))
    w = daily_window()

    def shifted(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("account"), "ticker", "trade_date", "close",
                         F.coalesce(F.lag("signal").over(w), F.lit(0)).alias("trade_signal"))

    runs = [
        shifted(ma_crossover_frame(p), "ma_crossover"),
        shifted(macd_signal_rule(exponential.macd(p, ["ticker"], "trade_date", "close")), "macd"),
        shifted(rsi_frame(p), "rsi"),
        shifted(breakout_frame(p), "volatility_breakout"),
    ]
    rows = runs[0]
    for r in runs[1:]:
        rows = rows.unionByName(r)
    # The signal rows feed several branches of the fill logic; they are written once.
    fills = shared_cash_fills(materialize(rows), initial_cash=cash, fee=fee).withColumnRenamed("account", "strategy")
    total = F.col("cash") + F.col("value")
    bh_rows = _held_from_start(spark, data_dir, cash).select(
        F.lit("buy_and_hold").alias("strategy"), "trade_date", "cash", "value", total.alias("total"),
        (total - F.lit(cash)).alias("cum_pnl"))
    return fills.unionByName(bh_rows)
