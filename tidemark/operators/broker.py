"""Next-bar trading of daily signals under a strict broker.

Up to a ticker's first breach its position and cash are running sums, and nothing after
the breach counts, so no row-by-row replay is needed. A ticker's series is bounded by the
store's calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.series import daily_window

#: Money is added up as decimals, so that a purchase for exactly the cash left is none too dear.
_MONEY = "decimal(24,6)"


def trade_next_bar(rows: DataFrame, cash: float, shares: float = 0.0, qty: float = 1.0) -> DataFrame:
    """Per ticker of ``rows`` (ticker, trade_date, close, trade_signal): buy ``qty`` at the
    close where ``trade_signal`` is above 0, sell where it is below, whatever its size.

    A purchase for more than the cash left or a sale of more than is held is a breach: it
    and all that follows is left out. Returns ticker, position, cash, equity (with the last
    close reached), breach and breach_date, for tickers with two rows or more."""
    upto = daily_window().rowsBetween(Window.unboundedPreceding, 0)
    side = F.coalesce(F.signum("trade_signal"), F.lit(0.0))
    d = rows.select("ticker", "trade_date", "close", (side * F.lit(qty)).cast(_MONEY).alias("dq"),
                    (side * F.lit(qty) * F.col("close")).cast(_MONEY).alias("cost"))
    d = d.select("*", (F.lit(shares).cast(_MONEY) + F.sum("dq").over(upto)).alias("position"),
                 (F.lit(cash).cast(_MONEY) - F.sum("cost").over(upto)).alias("cash"))
    breach = F.when((F.col("dq") > 0) & (F.col("cash") < 0), "insufficient cash").when(
        (F.col("dq") < 0) & (F.col("position") < 0), "insufficient shares")
    d = d.withColumn("breach", breach)
    state = lambda position, money, *more: F.struct(position.cast("double").alias("position"), money.cast("double").alias("cash"), "close", *more)
    broken = state(F.col("position") - F.col("dq"), F.col("cash") + F.col("cost"), "breach", "trade_date")
    ends = d.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.max_by(state(F.col("position"), F.col("cash")), "trade_date").alias("last"),
        F.min_by(broken, F.when(F.col("breach").isNotNull(), F.col("trade_date"))).alias("broken")).where("n > 1")
    position, money, close = (F.coalesce(f"broken.{c}", f"last.{c}") for c in ("position", "cash", "close"))
    return ends.select("ticker", position.alias("position"), money.alias("cash"), (money + position * close).alias("equity"),
                       F.col("broken.breach").alias("breach"), F.col("broken.trade_date").alias("breach_date"))


def trade_supplied_signals(prices: DataFrame, signals: DataFrame, cash: float, shares: float = 0.0,
                           qty: float = 1.0) -> DataFrame:
    """:func:`trade_next_bar` on ``signals`` (ticker, trade_date, signal) from any origin; a
    day's signal trades at the next close of ``prices`` (ticker, trade_date, close).

    ``aligned`` tells whether a ticker has exactly one signal for each price and none
    besides. Where it hasn't, nothing is traded and the other columns are NULL."""
    given = signals.groupBy("ticker", "trade_date").agg(F.first("signal").alias("signal"), F.count(F.lit(1)).alias("_given"))
    both = prices.withColumn("_priced", F.lit(True)).join(given, ["ticker", "trade_date"], "full")
    fits = F.coalesce(F.col("_priced") & (F.col("_given") == 1), F.lit(False))
    both = both.withColumn("aligned", F.min(fits).over(Window.partitionBy("ticker")))
    checked = both.groupBy("ticker").agg(F.first("aligned").alias("aligned"), F.count("_priced").alias("n")).where("n > 1")
    traded = trade_next_bar(both.where("aligned").withColumn("trade_signal", F.lag("signal").over(daily_window())), cash, shares, qty)
    return checked.drop("n").join(traded, "ticker", "left")
