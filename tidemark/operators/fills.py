"""Next-bar fills from one shared cash pool per account, with fees.

Each account (a strategy run) trades a panel of tickers: the previous date's signal
acts at today's close ``p``. A sell sells ``min(qty, held)`` for ``p * (1 - fee)``; a
buy buys ``min(qty, floor(cash / (p * (1 + fee))))`` at ``p * (1 + fee)``; tickers are
taken by name within a date.

While cash never binds, positions follow a reflected walk per ticker: with ``S`` the
running sum of requested quantities, the position is ``S - least(0, running min S)``.
That form runs in parallel per ticker. Cash is then checked in (date, ticker) order;
an account whose check fails anywhere is replayed exactly by a serial scan over its
fill candidates (the shared pool makes one account inherently sequential), streamed
in date order through ``mapInPandas`` so that only the account's running state is
in memory; the other accounts keep the parallel result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS = Window.unboundedPreceding


def _serial(initial_cash: float, fee: float, qty: float):
    """Serial fills over an account's candidate rows, which arrive sorted by (account,
    trade_date, ticker) in Arrow batches. State (cash and holdings of the current
    account) is carried across batches, so no account is ever held whole in memory."""
    def run(batches):
        account, cash, held = None, initial_cash, {}
        for pdf in batches:
            out_pos, out_flow = [], []
            for acct, ticker, p, q in zip(pdf["account"], pdf["ticker"], pdf["close"], pdf["req"]):
                if acct != account:
                    account, cash, held = acct, initial_cash, {}
                h = held.get(ticker, 0.0)
                dpos, flow = 0.0, 0.0
                if q < 0:
                    dpos = -min(qty, h)
                    flow = -dpos * p * (1.0 - fee)
                elif q > 0:
                    unit = p * (1.0 + fee)
                    dpos = max(float(min(qty, math.floor(cash / unit))), 0.0) if unit > 0 else 0.0
                    flow = -dpos * unit
                cash += flow
                held[ticker] = h + dpos
                out_pos.append(dpos)
                out_flow.append(flow)
            pdf = pdf.assign(dpos=out_pos, flow=out_flow)
            yield pdf[["account", "ticker", "trade_date", "dpos", "flow"]]
    return run


def shared_cash_fills(rows: DataFrame, *, initial_cash: float = 1_000_000.0, fee: float = 0.0035,
                      qty: float = 1.0) -> DataFrame:
    """Daily cash and holdings value per account.

    ``rows``: account, ticker, trade_date, close (NULL when missing) and trade_signal
    (the signal that acts on this row). Returns account, trade_date, cash, value
    (sum of position x close, missing adding 0), total and cum_pnl.
    """
    buy_unit = F.col("close") * F.lit(1.0 + fee)
    sell_unit = F.col("close") * F.lit(1.0 - fee)
    r = rows.withColumn("req", F.when(F.col("close").isNotNull(), F.col("trade_signal") * F.lit(qty))
                        .otherwise(F.lit(0.0)))
    # Parallel form: reflected walk per (account, ticker); a ticker's series is bounded
    # by the calendar.
    wt = Window.partitionBy("account", "ticker").orderBy("trade_date").rowsBetween(ROWS, 0)
    s = F.sum("req").over(wt)
    r = r.withColumn("_s", s).withColumn("pos", F.col("_s") - F.least(F.lit(0.0), F.min("_s").over(wt)))
    r = r.withColumn("dpos", F.col("pos") - F.coalesce(
        F.lag("pos").over(Window.partitionBy("account", "ticker").orderBy("trade_date")), F.lit(0.0)))
    r = r.withColumn("flow", F.when(F.col("dpos") > 0, -F.col("dpos") * buy_unit)
                     .when(F.col("dpos") < 0, -F.col("dpos") * sell_unit).otherwise(F.lit(0.0)))
    # Cash before each row: end of the previous date plus earlier tickers of the date.
    daily = r.groupBy("account", "trade_date").agg(F.sum("flow").alias("_dflow"))
    wd = Window.partitionBy("account").orderBy("trade_date")
    daily = daily.withColumn("_cash_open", F.lit(initial_cash) + F.coalesce(
        F.sum("_dflow").over(wd.rowsBetween(ROWS, -1)), F.lit(0.0)))
    wday = Window.partitionBy("account", "trade_date").orderBy("ticker").rowsBetween(ROWS, -1)
    chk = r.join(daily.select("account", "trade_date", "_cash_open"), ["account", "trade_date"])
    chk = chk.withColumn("_cash_before", F.col("_cash_open") + F.coalesce(F.sum("flow").over(wday), F.lit(0.0)))
    binds = chk.where((F.col("dpos") > 0) & (F.floor(F.col("_cash_before") / buy_unit) < F.col("dpos")))
    bad = binds.select("account").distinct()

    ok_fills = r.join(bad, "account", "left_anti").select("account", "ticker", "trade_date", "dpos", "flow")
    candidates = (rows.join(bad, "account", "left_semi")
                  .where(F.col("close").isNotNull() & (F.col("trade_signal") != 0))
                  .select("account", "ticker", "trade_date", "close",
                          (F.col("trade_signal") * F.lit(qty)).alias("req")))
    serial = (candidates.repartition("account").sortWithinPartitions("account", "trade_date", "ticker")
              .mapInPandas(_serial(initial_cash, fee, qty),
                           schema="account string, ticker string, trade_date date, dpos double, flow double"))
    fills = ok_fills.unionByName(serial)

    # Valuation on every panel row.
    v = rows.select("account", "ticker", "trade_date", "close").join(
        fills, ["account", "ticker", "trade_date"], "left")
    v = v.withColumn("pos", F.sum(F.coalesce("dpos", F.lit(0.0))).over(wt))
    per_date = v.groupBy("account", "trade_date").agg(
        F.sum(F.coalesce("flow", F.lit(0.0))).alias("_dflow"),
        F.sum(F.col("pos") * F.coalesce("close", F.lit(0.0))).alias("value"))
    per_date = per_date.withColumn("cash", F.lit(initial_cash) + F.sum("_dflow").over(wd.rowsBetween(ROWS, 0)))
    return per_date.select("account", "trade_date", "cash", "value",
                           (F.col("cash") + F.col("value")).alias("total"),
                           (F.col("cash") + F.col("value") - F.lit(initial_cash)).alias("cum_pnl"))
