"""Tick backtests: strategies sharing one account, equity curves, per-strategy reports,
side-by-side comparisons and the feed demo with its signal log and alerts.

Signals come from one blocked pass over the tick series
(:mod:`tidemark.operators.strategies`); balances are running sums split by time
bucket, so neither a busy symbol nor the single shared account lands in one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div, units, utc_text
from tidemark.operators import orders as ords
from tidemark.operators import risk
from tidemark.operators import strategies as strat
from tidemark.operators.compounding import running_product_peak
from tidemark.operators.sweeps import sweep_zscore
from tidemark.operators.series import blocked, density_buckets, running_totals, tick_series
from tidemark.session import materialize, output_dir
from tidemark.tables import read_table

FEED_CASH = 100_000.0


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_series(read_table(spark, data_dir, "ticks"))


def _target(spark: SparkSession) -> int:
    return int(spark.conf.get("tidemark.series.bucketRows", "1000000"))


def shared_account_ledger(signals: DataFrame, cash: float) -> DataFrame:
    """Fill signal rows (symbol, ts, seq, rank, qty, price) into one account in
    (ts, seq, rank) order: the symbol's position and the account's cash after each."""
    spark = signals.sparkSession
    order = ["ts", "seq", "rank"]
    d = density_buckets(signals, ["symbol"], "ts", target_rows=_target(spark))
    d = running_totals(d, ["symbol"], order, "_bucket", sums={"position": "qty"}).drop("_bucket")
    d = density_buckets(d, [], "ts", target_rows=_target(spark))
    d = running_totals(d, [], order, "_bucket", sums={"_spent": F.col("qty") * F.col("price")}).drop("_bucket")
    return d.withColumn("cash", F.lit(cash) - F.col("_spent")).drop("_spent")


def backtest_ticks(spark: SparkSession, data_dir: str, cash: float = FEED_CASH, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Z-score reversion then channel breakout on every symbol, filled at the signalling
    tick's price into one account; the order ledger with position and cash after each."""
    sig = materialize(strat.signal_rows(_series(spark, data_dir), strat.FEED_STRATEGIES, decimals=decimals))
    led = shared_account_ledger(sig, cash)
    return led.select("seq", "rank", "symbol", F.col("qty").alias("dq"), "price", "position", "cash")


def equity_curve(spark: SparkSession, data_dir: str, cash: float = FEED_CASH, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Equity after every tick of one account trading z-score reversion (5 rows, k = 1,
    10 units) on all symbols: cash plus every position at its symbol's latest price.

    Per symbol, the change of position x price at each tick is
    ``pos * p - (pos - dq) * p_prev``; the account's equity is the opening cash plus the
    running sums of those changes and of the cash flows over all ticks."""
    s = _series(spark, data_dir)
    wide = strat.signal_columns(s, [strat.zscore(5, 1.0, 10.0)], decimals)
    b = blocked(wide, halo=1)
    wide = b.finish(b.df.withColumn("_p_prev", b.lag("price")))
    wide = wide.select("symbol", "ts", "seq", "price", "_p_prev", (F.col("sig_0") * F.lit(10.0)).alias("dq"))
    # Each running total reads its input twice (local pass and bucket totals), so the
    # inputs are written once rather than recomputed from the ticks.
    d = density_buckets(materialize(wide), ["symbol"], "ts", target_rows=_target(spark))
    d = materialize(running_totals(d, ["symbol"], ["ts", "seq"], "_bucket", sums={"pos": "dq"}).drop("_bucket"))
    delta = F.col("pos") * F.col("price") - (F.col("pos") - F.col("dq")) * F.coalesce("_p_prev", F.lit(0.0))
    d = d.withColumn("_delta", delta).withColumn("_flow", F.col("dq") * F.col("price"))
    d = density_buckets(d, [], "ts", target_rows=_target(spark))
    d = running_totals(d, [], ["ts", "seq"], "_bucket", sums={"_held": "_delta", "_spent": "_flow"})
    c = F.lit(cash) - F.col("_spent")
    return d.select("seq", "ts", c.alias("cash"), (c + F.col("_held")).alias("equity"))


def feed_backtest_alerts(spark: SparkSession, data_dir: str, cash: float = FEED_CASH,
                         threshold: float = ords.ALERT_NOTIONAL, out_dir: str | None = None,
                         decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """The feed demo: z-score and breakout signals on all ticks into one account.
    Writes the signal log, the alert log and the trade ledger below ``out_dir``;
    returns one row with final cash, trades, log lines, alerts and positions."""
    folder = output_dir(spark, "feed_backtest_alerts", out_dir)
    sig = strat.signal_rows(_series(spark, data_dir), strat.FEED_STRATEGIES, decimals=decimals)
    sig = sig.withColumn("action", F.when(F.col("qty") > 0, "BUY").otherwise("SELL")) \
        .withColumn("notional", F.abs("qty") * F.col("price"))
    sig.write.mode("overwrite").parquet(f"{folder}/signals")
    sig = spark.read.parquet(f"{folder}/signals")
    line = F.format_string("%s %s %s %.0f %s @ %.2f", utc_text("ts"),
                           F.col("strategy"), F.col("action"), F.abs("qty"), F.col("symbol"), F.col("price"))
    sig.select("seq", "strategy", line.alias("line")).write.mode("overwrite").parquet(f"{folder}/signal_log")
    sig.where(F.col("notional") >= threshold).select("seq", "strategy", "symbol", "notional") \
        .write.mode("overwrite").parquet(f"{folder}/alert_log")
    shared_account_ledger(sig, cash).select("seq", "rank", "strategy", "symbol", "qty", "price", "position", "cash") \
        .write.mode("overwrite").parquet(f"{folder}/trade_ledger")
    per_symbol = sig.groupBy("symbol").agg(F.sum("qty").alias("pos"))
    positions = per_symbol.agg(F.map_from_entries(F.collect_list(F.struct("symbol", "pos"))).alias("positions"))
    totals = sig.agg((F.lit(cash) - F.coalesce(F.sum(F.col("qty") * F.col("price")), F.lit(0.0))).alias("cash"),
                     F.count(F.lit(1)).alias("trades"), F.count(F.lit(1)).alias("log_lines"),
                     F.count_if(F.col("notional") >= threshold).alias("alerts"))
    return totals.crossJoin(positions).select("cash", "trades", "log_lines", "alerts", "positions")


def feed_positions(ticks: DataFrame, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """The feed's strategies on any table of ticks (symbol, ts, seq, price, volume): per
    symbol its ticks, their volume, and the trades, position and cash flow that filling
    every signal at its tick's price gives."""
    rows = strat.signal_rows(tick_series(ticks), strat.FEED_STRATEGIES, nonzero=False, decimals=decimals)
    # Every tick has a row for each strategy; the first one's stands for the tick.
    tick = F.col("rank") == 1
    return rows.groupBy("symbol").agg(
        F.count_if(tick).alias("ticks"), F.sum(F.when(tick, F.col("volume"))).alias("volume"), F.count_if(F.col("signal") != 0).alias("trades"),
        F.sum("qty").alias("position"), (-F.sum(F.col("qty") * F.col("price"))).alias("cash_flow"))


def tick_backtest_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Mean reversion (5 rows) and momentum (window 3) backtested separately on every
    symbol, each an account with cash 0 trading 10 units per signal. Writes the order
    ledger (with status), the equity curves and the error log of invalid orders below
    ``out_dir``; returns return, Sharpe, drawdown, VaR and shortfall per (strategy, symbol)."""
    folder = output_dir(spark, "tick_backtest_report", out_dir)
    runs = [strat.mean_reversion(5, 10.0), strat.momentum(3, 10.0)]
    wide = strat.signal_columns(tick_series(read_table(spark, data_dir, "ticks"), volume=False), runs, decimals, blocks=True)
    # Balances are kept in whole price units (cents by default; sizes are whole too), so
    # an account whose equity returns to exactly zero gives an undefined return rather
    # than a huge one from rounding noise.
    # Everything below reads these rows several times, block by block. Stored rows keep their
    # place, so none of it shuffles the ticks again.
    wide = wide.persist(StorageLevel.DISK_ONLY)
    wide.count()
    sums, equity = {}, []
    for i in range(len(runs)):
        dq = F.col(f"sig_{i}").cast("long") * F.lit(10)
        sums |= {f"pos_{i}": dq, f"flow_{i}": dq * F.col("_p")}
    d = running_totals(wide, ["symbol"], ["rn"], "_blk", sums=sums)
    for i in range(len(runs)):
        # An order fills at its tick's price, so only the position held before it gains.
        held = F.col(f"pos_{i}") - F.col(f"sig_{i}").cast("long") * F.lit(10)
        now = F.col(f"pos_{i}") * F.col("_p") - F.col(f"flow_{i}")
        r = F.coalesce(safe_div(now, now - held * (F.col("_p") - F.col("_p0"))) - F.lit(1.0), F.lit(0.0))
        equity += [now.alias(f"_equity_{i}"), r.alias(f"r_{i}"), (F.lit(1.0) + r).alias(f"_f_{i}")]
    d = running_product_peak(d.select("*", *equity), ["symbol"], ["rn"], "_blk", {str(i): f"_f_{i}" for i in range(len(runs))})
    unit = F.lit(10.0**decimals)
    items = [F.struct(F.lit(run.name).alias("strategy"), F.col(f"sig_{i}").alias("signal"),
                      (F.col(f"sig_{i}") * F.lit(10)).cast("double").alias("dq"), F.col(f"pos_{i}").cast("double").alias("position"),
                      (-F.col(f"flow_{i}") / unit).alias("cash"), (F.col(f"_equity_{i}") / unit).alias("equity"), F.col(f"r_{i}").alias("r"),
                      F.col(f"v_{i}").alias("v"), safe_div(F.col(f"peak_{i}") - F.col(f"v_{i}"), F.col(f"peak_{i}")).alias("dd"))
             for i, run in enumerate(runs)]
    curve = d.select("symbol", "ts", "seq", "price", F.inline(F.array(*items)))
    # The equity curve is computed once and written; the order ledger, its error log
    # and the report are read from it.
    curve.select("strategy", "symbol", "ts", "seq", "price", "signal", "dq", "position", "cash", "equity", "r", "v",
                 "dd").write.mode("overwrite").parquet(f"{folder}/equity_curve")
    wide.unpersist()
    curve = spark.read.parquet(f"{folder}/equity_curve")

    orders = curve.where(F.col("signal") != 0).select(
        "strategy", "symbol", "ts", "seq", F.when(F.col("dq") > 0, "BUY").otherwise("SELL").alias("action"),
        F.abs("dq").alias("qty"), "price")
    orders = orders.withColumn("error", ords.validation()).withColumn(
        "status", F.when(F.col("error").isNull(), "FILLED").otherwise("INVALID"))
    orders.write.mode("overwrite").parquet(f"{folder}/order_ledger")
    spark.read.parquet(f"{folder}/order_ledger").where(F.col("status") == "INVALID") \
        .write.mode("overwrite").parquet(f"{folder}/error_log")

    var = risk.exact_quantile(curve, ["strategy", "symbol"], "r", 0.05, "var_95", stored=True)
    # Totals of the whole curve rather than its last row: finding that row by time would sort
    # all rows, and the ledger holds the rows with a signal, so it need not be read again.
    spent = F.sum(F.col("dq").cast("long") * units("price", decimals))
    return curve.join(F.broadcast(var), ["strategy", "symbol"]).groupBy("strategy", "symbol").agg(
        F.count_if(F.col("signal") != 0).alias("trades"),
        F.sum("dq").alias("final_position"), (-spent / unit).alias("final_cash"),
        (F.product(F.lit(1.0) + F.col("r")) - F.lit(1.0)).alias("total_return"),
        safe_div(F.avg("r"), F.stddev_samp("r")).alias("sharpe"),
        F.coalesce(F.max("dd"), F.lit(0.0)).alias("max_drawdown"),
        F.first("var_95").alias("var_95"),
        F.avg(F.when(F.col("r") <= F.col("var_95"), F.col("r"))).alias("es_95"))


def tick_backtest_ledger(spark: SparkSession, data_dir: str, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Every order that mean reversion and momentum send in :func:`tick_backtest_report`."""
    orders = strat.signal_rows(_series(spark, data_dir), [strat.mean_reversion(5, 10.0), strat.momentum(3, 10.0)], decimals=decimals).select(
        "strategy", "symbol", "seq", F.when(F.col("qty") > 0, "BUY").otherwise("SELL").alias("action"),
        F.abs("qty").alias("qty"), "price")
    return orders.withColumn("status", F.when(ords.validation().isNull(), "FILLED").otherwise("INVALID"))


def strategy_parameter_sweep(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = (5, 10, 20, 50),
                             thresholds: tuple[float, ...] = (1.0, 1.5, 2.0), qty: int = 10) -> DataFrame:
    """Z-score reversion on every symbol under each window and threshold, each with its own
    account of cash 0: trades, position, PnL at the last price, and ``best`` on the setting
    that earned most (ties: the smaller window, then the smaller threshold)."""
    return sweep_zscore(_series(spark, data_dir), windows, thresholds, qty)


def compare_strategies(spark: SparkSession, data_dir: str, decimals: int = strat.PRICE_SCALE) -> DataFrame:
    """Four tick strategies run independently per symbol (cash 0, 10 units per signal):
    trades, position, cash, value at the last price and PnL side by side."""
    runs = [strat.mean_reversion(5, 10.0), strat.momentum(3, 10.0), strat.zscore(5, 1.0, 10.0),
            strat.breakout(3, 10.0)]
    s = materialize(_series(spark, data_dir).select("symbol", "ts", "seq", "price", "rn"))
    rows = strat.signal_rows(s, runs, nonzero=False, decimals=decimals)
    last = s.groupBy("symbol").agg(F.max_by("price", F.struct("ts", "seq")).alias("_last"))
    agg = rows.groupBy("strategy", "symbol").agg(
        F.count_if(F.col("signal") != 0).alias("trades"), F.sum("qty").alias("position"),
        (-F.sum(F.col("qty") * F.col("price"))).alias("cash"))
    out = agg.join(last, "symbol")
    value = F.col("cash") + F.col("position") * F.col("_last")
    return out.select("strategy", "symbol", "trades", "position", "cash", value.alias("value"), value.alias("pnl"))
