"""Named tick strategies evaluated together on one blocked pass over the tick series.

Several strategies on the same symbols share one shuffle: every strategy's signal is a
column over the same blocks, and the result is unpivoted to one row per
(tick, strategy) signal with the strategy's rank (its position in the list), which
fixes the fill order of strategies that signal on the same tick.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import units
from tidemark.operators import signals as sig
from tidemark.operators.indicators import rolling_zscore
from tidemark.operators.series import blocked

PRICE_SCALE = 2  # decimals of a tick price, unless a job is told otherwise


@dataclass(frozen=True)
class Strategy:
    """A strategy: ``kind`` is one of mean_reversion, momentum, zscore_reversion,
    channel_breakout, windowed_mean_trend; ``qty`` is the
    size of every order it sends."""

    name: str
    kind: str
    qty: float = 10.0
    params: dict = field(default_factory=dict)

    @property
    def halo(self) -> int:
        p = self.params
        if self.kind == "mean_reversion":
            return p.get("window", 5) - 1
        if self.kind == "momentum":
            return p.get("window", 3) - 1
        if self.kind == "zscore_reversion":
            return p.get("window", 20) - 1
        if self.kind == "channel_breakout":
            return p.get("lookback", 20)
        if self.kind == "windowed_mean_trend":
            return p.get("window", 20) - 1
        return 0


def zscore(window: int = 5, k: float = 1.0, qty: float = 10.0, name: str = "zscore_reversion") -> Strategy:
    return Strategy(name, "zscore_reversion", qty, {"window": window, "k": k})


def breakout(lookback: int = 3, qty: float = 5.0, name: str = "channel_breakout") -> Strategy:
    return Strategy(name, "channel_breakout", qty, {"lookback": lookback})


def mean_reversion(window: int = 5, qty: float = 10.0, name: str = "mean_reversion") -> Strategy:
    return Strategy(name, "mean_reversion", qty, {"window": window})


def momentum(window: int = 3, qty: float = 10.0, name: str = "momentum") -> Strategy:
    return Strategy(name, "momentum", qty, {"window": window})


#: The two strategies of the tick feed demo, in fill order.
FEED_STRATEGIES = (zscore(5, 1.0, 10.0), breakout(3, 5.0))


def signal_columns(series: DataFrame, strategies: tuple[Strategy, ...] | list[Strategy],
                   decimals: int = PRICE_SCALE, blocks: bool = False) -> DataFrame:
    """The tick series with one ``sig_<i>`` column per strategy (and ``z_<i>``,
    ``high_<i>``, ``low_<i>`` where the rule has them) computed in one blocked pass.

    With ``blocks`` it also has each tick's price in whole units ``_p``, that of the tick
    before ``_p0`` (NULL on a symbol's first) and the tick's block ``_blk``. Rows lie together
    by symbol and block, so running totals split by block need no other shuffle."""
    halo = max([s.halo for s in strategies] + [int(blocks)])
    b = blocked(series.withColumn("_p", units("price", decimals)), halo=halo)
    cols = []
    for i, s in enumerate(strategies):
        p = s.params
        if s.kind == "mean_reversion":
            cols.append(sig.mean_reversion(b, p.get("window", 5), "_p").alias(f"sig_{i}"))
        elif s.kind == "momentum":
            cols.append(sig.momentum(b, p.get("window", 3)).alias(f"sig_{i}"))
        elif s.kind == "zscore_reversion":
            n = p.get("window", 20)
            cols.append(sig.zscore_reversion(b, n, p.get("k", 2.0), "_p").alias(f"sig_{i}"))
            cols.append(rolling_zscore(b, n, "_p").alias(f"z_{i}"))
        elif s.kind == "channel_breakout":
            s_col, high, low = sig.channel_breakout(b, p.get("lookback", 20))
            cols += [s_col.alias(f"sig_{i}"), high.alias(f"high_{i}"), low.alias(f"low_{i}")]
        elif s.kind == "windowed_mean_trend":
            cols.append(sig.windowed_mean_trend(b, p.get("window", 20), "_p").alias(f"sig_{i}"))
        else:
            raise ValueError(f"unknown strategy kind {s.kind!r}")
    if blocks:
        return b.select("*", b.lag("_p").alias("_p0"), *cols).where(F.col("_copy") == 0).drop("_copy")
    return b.finish(b.select("*", *cols)).drop("_p")


def signal_rows(series: DataFrame, strategies: tuple[Strategy, ...] | list[Strategy],
                nonzero: bool = True, decimals: int = PRICE_SCALE) -> DataFrame:
    """One row per (tick, strategy): symbol, ts, seq, price, volume, rn, strategy, rank (1-based
    position in ``strategies``), signal, qty (signed: sells negative), z, high, low."""
    wide = signal_columns(series, strategies, decimals)
    items = []
    for i, s in enumerate(strategies):
        items.append(F.struct(
            F.lit(s.name).alias("strategy"),
            F.lit(i + 1).alias("rank"),
            F.col(f"sig_{i}").alias("signal"),
            (F.col(f"sig_{i}") * F.lit(float(s.qty))).alias("qty"),
            (F.col(f"z_{i}") if f"z_{i}" in wide.columns else F.lit(None).cast("double")).alias("z"),
            (F.col(f"high_{i}") if f"high_{i}" in wide.columns else F.lit(None).cast("double")).alias("high"),
            (F.col(f"low_{i}") if f"low_{i}" in wide.columns else F.lit(None).cast("double")).alias("low"),
        ))
    long = wide.select("symbol", "ts", "seq", "price", *(c for c in ("volume",) if c in wide.columns), "rn", F.inline(F.array(*items)))
    return long.where(F.col("signal") != 0) if nonzero else long
