"""Jobs over the tick feed: cleaning, ordering, indicators, signals and per-symbol risk.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet tables, and
returns a DataFrame. The tick series (valid prices, once per ``seq``, numbered per
symbol in ``(ts, seq)`` order) is built by
:func:`tidemark.operators.series.tick_series`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null, units, utc_text
from tidemark.operators import indicators as ind
from tidemark.operators import risk
from tidemark.operators import signals as sig
from tidemark.operators import strategies as strat
from tidemark.operators.exponential import exponential_mean, macd, reach
from tidemark.operators.series import (blocked, density_buckets, once_per_seq, running_totals,
                                       tick_series)
from tidemark.session import materialize
from tidemark.tables import read_table

SERIES_COLS = ["symbol", "seq", "ts", "price"]


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_series(read_table(spark, data_dir, "ticks"))


def _series_with_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series with each tick's previous price (``prev_price``), from the same pass,
    so returns need no further shuffle."""
    return tick_series(read_table(spark, data_dir, "ticks"), previous={"prev_price": F.col("price")})


# ------------------------------------------------------------------ cleaning and order
def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks once per seq; NaN prices become NULL, zero prices stay."""
    t = once_per_seq(read_table(spark, data_dir, "ticks").select("symbol", "ts", "seq", "price", "volume"))
    return t.select("symbol", "ts", "seq", nan_to_null("price").alias("price"), "volume")


def order_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every tick (once per seq, all rows kept) within its symbol by (ts, seq);
    arrival order plays no part."""
    s = tick_series(read_table(spark, data_dir, "ticks"), valid_only=False)
    return s.select("symbol", "ts", "seq", F.col("rn").alias("rank"))


def select_symbols(spark: SparkSession, data_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Every ticks row of the listed symbols (exact match, replays included). Without a
    list, the ETFs of the instrument master. The list is matched with a semi join, so
    it may be as long as the symbol universe."""
    ticks = read_table(spark, data_dir, "ticks")
    if symbols is not None:
        wanted = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    else:
        wanted = read_table(spark, data_dir, "instruments").where(F.col("type") == "ETF").select("symbol")
    return ticks.join(wanted.distinct(), "symbol", "left_semi").select(
        "symbol", "ts", "seq", "price", "volume", "received_at")


def series_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: first and last valid tick by (ts, seq) and the count of valid ticks."""
    t = once_per_seq(read_table(spark, data_dir, "ticks").where(
        F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") > 0)))
    o = F.struct("ts", "seq")
    return t.groupBy("symbol").agg(
        F.min_by("ts", o).alias("first_ts"), F.min_by("price", o).alias("first_price"),
        F.max_by("ts", o).alias("last_ts"), F.max_by("price", o).alias("last_price"),
        F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------------ indicators
def tick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, price / previous price - 1 (NULL on the first row)."""
    return risk.tick_returns(_series_with_previous(spark, data_dir)).select(*SERIES_COLS, "ret")


def price_change(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Per symbol, price minus the price ``k`` rows earlier."""
    b = blocked(_series(spark, data_dir), halo=k)
    return b.finish(b.select(*SERIES_COLS, "_copy", "_blk", ind.price_change(b, k=k).alias("change")))


def sma(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per symbol, mean of the last ``n`` prices; NULL on the first n-1 rows."""
    b = blocked(_series(spark, data_dir), halo=n - 1)
    return b.finish(b.select(*SERIES_COLS, "_copy", "_blk", ind.sma(b, n).alias("sma")))


def sma_partial(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per symbol, mean of up to the last ``n`` prices, defined from the first row."""
    b = blocked(_series(spark, data_dir), halo=n - 1)
    return b.finish(b.select(*SERIES_COLS, "_copy", "_blk", ind.sma(b, n, full=False).alias("sma")))


def expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, mean of all prices so far, current included."""
    s = tick_series(read_table(spark, data_dir, "ticks"), sums={"_sum_p": F.col("price")})
    return s.select(*SERIES_COLS, (F.col("_sum_p") / F.col("rn")).alias("mean"))


def rolling_std(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per symbol, sample deviation of the last ``n`` prices; NULL on the first n-1 rows."""
    b = blocked(_series(spark, data_dir), halo=n - 1)
    return b.finish(b.select(*SERIES_COLS, "_copy", "_blk", ind.rolling_std(b, n).alias("std")))


def rolling_zscore(spark: SparkSession, data_dir: str, n: int = 20, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Per symbol, (price - mean) / population deviation over the last ``n`` prices."""
    b = blocked(_series(spark, data_dir).withColumn("_p", units("price", decimals)), halo=n - 1)
    return b.finish(b.select(*SERIES_COLS, "_copy", "_blk", ind.rolling_zscore(b, n, "_p").alias("z")))


def price_channel(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per symbol, high and low of the previous ``n`` prices, current excluded."""
    b = blocked(_series(spark, data_dir), halo=n)
    high, low = ind.price_channel(b, n)
    return b.finish(b.select(*SERIES_COLS, "_copy", "_blk", high.alias("high"), low.alias("low")))


def tick_ema(spark: SparkSession, data_dir: str, span: float = 12) -> DataFrame:
    """Per symbol, exponential mean of prices from the first tick on."""
    b = blocked(_series(spark, data_dir), halo=reach(span))
    return b.finish(exponential_mean(b.df, [*b.keys, "_blk"], "rn", "price", span, "ema").select(*SERIES_COLS, "_copy", "_blk", "ema"))


def tick_macd(spark: SparkSession, data_dir: str, fast: float = 12, slow: float = 26, signal: float = 9) -> DataFrame:
    """Per symbol, MACD line and signal line of tick prices."""
    b = blocked(_series(spark, data_dir).select(*SERIES_COLS, "rn"), halo=reach(max(fast, slow), signal))
    d = macd(b.df, [*b.keys, "_blk"], "rn", "price", fast, slow, signal)
    return b.finish(d.select(*SERIES_COLS, "_copy", "_blk", "line", "signal_line"))


def _returns_block(spark: SparkSession, data_dir: str, n: int):
    b = blocked(_series(spark, data_dir), halo=n)
    b.df = b.df.withColumn("ret", ind.simple_return(b))
    return b


def rolling_volatility(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per symbol, sample deviation of the last ``n`` returns, current included."""
    b = _returns_block(spark, data_dir, n)
    return b.finish(b.select(*SERIES_COLS, "_copy", "_blk", ind.rolling_volatility(b, n).alias("vol")))


def rolling_sharpe(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per symbol, mean / sample deviation of the last ``n`` returns times sqrt(252)."""
    b = _returns_block(spark, data_dir, n)
    return b.finish(b.select(*SERIES_COLS, "_copy", "_blk", ind.rolling_sharpe(b, n).alias("sharpe")))


def rolling_metrics_report(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per symbol and tick: return, n-row mean, n-row sample deviation and n-row
    annualised Sharpe of returns, all from one sort of each block."""
    b = _returns_block(spark, data_dir, n)
    return b.finish(b.select(*SERIES_COLS, "_copy", "_blk", "ret",
                             ind.sma(b, n).alias("rolling_ma"),
                             ind.rolling_std(b, n).alias("rolling_std"),
                             ind.rolling_sharpe(b, n).alias("rolling_sharpe")))


def _peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with the running peak price, computed in the series' own pass, and the
    drawdown in both sign conventions."""
    s = tick_series(read_table(spark, data_dir, "ticks"), maxes={"peak": F.col("price")})
    return s.select("*", (F.col("price") / F.col("peak") - 1.0).alias("dd_below"),
                    ((F.col("peak") - F.col("price")) / F.col("peak")).alias("dd_from_peak"))


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, running peak and drawdown in both sign conventions."""
    return _peaks(spark, data_dir).select(*SERIES_COLS, "peak", "dd_below", "dd_from_peak")


# ------------------------------------------------------------------ signals
def _running_sums(spark: SparkSession, data_dir: str, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Series with price units ``_u`` and their running sums ``_sum_u``, computed in the
    series' own pass."""
    u = units("price", decimals)
    s = tick_series(read_table(spark, data_dir, "ticks"), sums={"_sum_u": u})
    return s.withColumn("_u", u)


def mean_reversion_signal(spark: SparkSession, data_dir: str, n: int = 5, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Per symbol, buy below and sell above the mean of the last up to ``n`` prices."""
    b = blocked(_series(spark, data_dir).withColumn("_p", units("price", decimals)), halo=n - 1)
    return b.finish(b.select(*SERIES_COLS, "_copy", "_blk", sig.mean_reversion(b, n, "_p").alias("signal")))


def momentum_signal(spark: SparkSession, data_dir: str, window: int = 3) -> DataFrame:
    """Per symbol, buy above / sell below the price ``window - 1`` rows earlier, from
    row ``window + 1``."""
    b = blocked(_series(spark, data_dir), halo=window - 1)
    return b.finish(b.select(*SERIES_COLS, "_copy", "_blk", sig.momentum(b, window).alias("signal")))


def expanding_mean_reversion(spark: SparkSession, data_dir: str, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Per symbol, buy below and sell above the mean of all prices so far."""
    s = _running_sums(spark, data_dir, decimals)
    return s.select(*SERIES_COLS, sig.expanding_mean_rule("rn", "_u", "_sum_u", reversion=True).alias("signal"))


def expanding_mean_trend(spark: SparkSession, data_dir: str, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Per symbol, buy above and sell below the mean of all prices so far."""
    s = _running_sums(spark, data_dir, decimals)
    return s.select(*SERIES_COLS, sig.expanding_mean_rule("rn", "_u", "_sum_u", reversion=False).alias("signal"))


def windowed_mean_trend(spark: SparkSession, data_dir: str, n: int = 20, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Per symbol, buy above / sell below the true mean of the last ``n`` prices; nothing
    until the window fills."""
    b = blocked(_series(spark, data_dir).withColumn("_p", units("price", decimals)), halo=n - 1)
    return b.finish(b.select(*SERIES_COLS, "_copy", "_blk", sig.windowed_mean_trend(b, n, "_p").alias("signal")))


def zscore_reversion(spark: SparkSession, data_dir: str, n: int = 20, k: float = 2.0, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Per symbol, buy when the n-tick z-score is at most -k, sell when at least k,
    with a reason text."""
    b = blocked(_series(spark, data_dir).withColumn("_p", units("price", decimals)), halo=n - 1)
    d = b.select(*SERIES_COLS, "_copy", "_blk", ind.rolling_zscore(b, n, "_p").alias("z"),
                    sig.zscore_reversion(b, n, k, "_p").alias("signal"))
    d = d.withColumn("reason", sig.zscore_reason(F.col("signal"), F.col("z"), k))
    return b.finish(d)


def channel_breakout(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per symbol, buy above the high and sell below the low of the previous ``n``
    ticks, with a reason text."""
    b = blocked(_series(spark, data_dir), halo=n)
    s, high, low = sig.channel_breakout(b, n)
    d = b.select(*SERIES_COLS, "_copy", "_blk", high.alias("high"), low.alias("low"), s.alias("signal"))
    d = d.withColumn("reason", sig.breakout_reason(F.col("signal"), F.col("high"), F.col("low")))
    return b.finish(d)


def moving_average_signal_variants(spark: SparkSession, data_dir: str, n: int = 5,
                                   decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Signals of the expanding-mean and the ``n``-row-mean reversion rules on every
    tick, one row per non-zero signal, with the short 'BUY SYM at PRICE' message."""
    s = _running_sums(spark, data_dir, decimals)
    b = blocked(s, halo=n - 1)
    d = b.select(*SERIES_COLS, "_copy", "_blk",
                    sig.expanding_mean_rule("rn", "_u", "_sum_u", reversion=True).alias("expanding"),
                    sig.mean_reversion(b, n, "_u").alias("windowed"))
    d = b.finish(d)
    long = d.select(*SERIES_COLS, F.inline(F.array(
        F.struct(F.lit("expanding").alias("strategy"), F.col("expanding").alias("signal")),
        F.struct(F.lit("windowed").alias("strategy"), F.col("windowed").alias("signal")))))
    long = long.where(F.col("signal") != 0)
    return long.select("seq", "strategy", "symbol", "ts", "price", "signal",
                       sig.short_message(F.col("signal"), F.col("symbol"), F.col("price")).alias("message"))


def combine_signals(spark: SparkSession, data_dir: str, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Union of the z-score (rank 1) and breakout (rank 2) signals, duplicates kept."""
    rows = strat.signal_rows(_series(spark, data_dir), strat.FEED_STRATEGIES, decimals=decimals)
    return rows.select("seq", "strategy", "rank", "symbol", "ts", "price", "qty")


def _zscore_orders(spark: SparkSession, data_dir: str, decimals: int) -> DataFrame:
    rows = strat.signal_rows(_series(spark, data_dir), [strat.zscore(5, 1.0, 10.0)], decimals=decimals)
    return rows.withColumn("action", F.when(F.col("signal") > 0, "BUY").otherwise("SELL"))


def signals_to_orders(spark: SparkSession, data_dir: str, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Fixed-size orders (10 units) from z-score signals at the tick's price, sells negative."""
    return _zscore_orders(spark, data_dir, decimals).select("seq", "symbol", "ts", "action", F.col("qty").alias("dq"), "price")


def signal_log(spark: SparkSession, data_dir: str, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """One log line per z-score signal with time, strategy, action, quantity, symbol,
    price and reason."""
    o = _zscore_orders(spark, data_dir, decimals)
    line = F.format_string("%s | %s | %s %.0f %s @ %.2f | %s", utc_text("ts"),
                           F.col("strategy"), F.col("action"), F.abs("qty"), F.col("symbol"), F.col("price"),
                           sig.zscore_reason(F.col("signal"), F.col("z"), 1.0))
    return o.select("seq", "ts", "strategy", "action", F.abs("qty").alias("qty"), "symbol", "price", "z",
                    line.alias("line"))


# ------------------------------------------------------------------ risk
def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.tick_returns(_series_with_previous(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str, q: float = 0.05) -> DataFrame:
    """Per symbol, exact ``q`` quantile of tick returns (linear interpolation)."""
    v = risk.quantile_and_shortfall(_returns(spark, data_dir), ["symbol"], q=q, shortfall=False)
    return v.select("symbol", F.col("var").alias("var_95"))


def value_at_risk_approx(spark: SparkSession, data_dir: str, q: float = 0.05) -> DataFrame:
    """Per symbol, an approximate ``q`` quantile of tick returns from a bounded sketch."""
    v = risk.approx_quantile(_returns(spark, data_dir), ["symbol"], q=q)
    return v.select("symbol", F.col("var").alias("var_95"))


def expected_shortfall(spark: SparkSession, data_dir: str, q: float = 0.05) -> DataFrame:
    """Per symbol, the ``q`` quantile of tick returns and the mean of returns at or below it."""
    v = risk.quantile_and_shortfall(_returns(spark, data_dir), ["symbol"], q=q)
    return v.select("symbol", F.col("var").alias("var_95"), F.col("es").alias("es_95"))


def symbol_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, sample deviation of all tick returns, not annualised."""
    r = _returns(spark, data_dir)
    return r.groupBy("symbol").agg(F.stddev_samp("ret").alias("volatility"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the deepest fall below the running peak (a non-positive fraction)."""
    return _peaks(spark, data_dir).groupBy("symbol").agg(F.min("dd_below").alias("max_drawdown"))


def pair_with_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's i-th tick return beside the benchmark ETF's i-th return."""
    s = materialize(_series_with_previous(spark, data_dir).select("symbol", "ts", "seq", "price", "rn", "prev_price"))
    bench = risk.benchmark_symbol(s, read_table(spark, data_dir, "instruments"))
    return risk.paired_returns(risk.tick_returns(s), bench)


def beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, beta of tick returns against the benchmark ETF's, paired by ordinal."""
    s = materialize(_series_with_previous(spark, data_dir).select("symbol", "ts", "seq", "price", "rn", "prev_price"))
    bench = risk.benchmark_symbol(s, read_table(spark, data_dir, "instruments"))
    r = risk.tick_returns(s)
    pairs = risk.paired_returns(r, bench)
    others = s.select("symbol").distinct().join(F.broadcast(bench), F.col("symbol") == F.col("bench"), "left_anti")
    return others.join(risk.beta(pairs), "symbol", "left").select(
        "symbol", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "beta")
