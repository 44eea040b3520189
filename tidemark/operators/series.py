"""Ordered series per key, built so that no task ever holds a whole key.

A tick feed is dominated by a few busy symbols (one may carry a large share of all
rows), and an order log by a few busy accounts. A window partitioned by symbol alone
would put such a symbol in one task. The two primitives here avoid that:

* :func:`running_totals` computes inclusive running aggregates (count, sum, max, min,
  last non-NULL value) per key. Rows are partitioned by ``(key, time bucket)``; each
  bucket's own running values are combined with the totals of all earlier buckets,
  taken from a small per-bucket table. Bucket widths come from :func:`density_buckets`,
  which gives busy keys narrow buckets and quiet keys one bucket.
* :class:`Blocked` splits a numbered series into blocks of consecutive rows and copies
  the last ``halo`` rows of each block in front of the next one, so bounded-frame
  windows (moving means, lags, channels) are exact inside every block.

Daily close series are bounded by their fixed calendar (about 1,040 business days per
ticker), so they use plain per-ticker windows (:func:`daily_series`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import add_nullable, col, nan_to_null, valid_price

UNBOUNDED = Window.unboundedPreceding

#: Rows a time bucket aims to hold for a busy key; quiet keys get a single bucket.
DEFAULT_BUCKET_ROWS = 1_000_000
#: Rows per block for bounded-frame windows. A task sorts whole blocks, several times where
#: windows build on each other, so this bounds its memory; the copied rows are few beside it.
DEFAULT_BLOCK_ROWS = 200_000


def density_buckets(df: DataFrame, keys: Sequence[str], ts: str, *,
                    target_rows: int = DEFAULT_BUCKET_ROWS, min_seconds: int = 1,
                    bounded_keys: bool = True, name: str = "_bucket") -> DataFrame:
    """Add a time-bucket number per key so that a bucket holds about ``target_rows`` rows.

    The per-key statistics table has one row per key. With ``bounded_keys`` (the key
    space is a fixed universe such as the symbol list) it is broadcast; otherwise it is
    joined by key, which adaptive execution splits if a key is skewed.
    """
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.unix_micros(F.col(ts))).alias("_t0"),
        F.max(F.unix_micros(F.col(ts))).alias("_t1"),
    )
    width_us = F.greatest(
        F.lit(min_seconds * 1_000_000),
        # In double: microseconds times rows overflow a long within months.
        F.ceil((F.col("_t1") - F.col("_t0") + 1).cast("double") * F.lit(target_rows) / F.col("_n")),
    ).cast("long")
    stats = stats.select(*keys, F.col("_t0"), width_us.alias("_w"))
    if bounded_keys:
        stats = F.broadcast(stats)
    if keys:
        joined = df.join(stats, list(keys), "inner")
    else:
        joined = df.crossJoin(stats)  # one statistics row: attaches two scalars
    bucket = F.floor((F.unix_micros(F.col(ts)) - F.col("_t0")) / F.col("_w")).cast("long")
    return joined.withColumn(name, bucket).drop("_t0", "_w")


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   bucket: str, *, count: str | None = None,
                   sums: Mapping[str, str | Column] | None = None,
                   maxes: Mapping[str, str | Column] | None = None,
                   mins: Mapping[str, str | Column] | None = None,
                   lasts: Mapping[str, str | Column] | None = None) -> DataFrame:
    """Inclusive running aggregates per ``keys`` in ``order``, split by ``bucket``.

    ``bucket`` must not decrease along ``order`` within a key, and keys must be non-NULL.
    ``count`` names a running row count (1-based row number). ``sums``, ``maxes``,
    ``mins`` and ``lasts`` map output names to input expressions; ``lasts`` gives the
    latest non-NULL value. The data is shuffled once, by ``(keys, bucket)``.
    """
    sums, maxes, mins, lasts = dict(sums or {}), dict(maxes or {}), dict(mins or {}), dict(lasts or {})
    base = df.columns
    inputs = {}
    for tag, spec in (("s", sums), ("x", maxes), ("n", mins), ("l", lasts)):
        for out, expr in spec.items():
            inputs[f"_i{tag}_{out}"] = col(expr)
    d0 = df.select("*", *[e.alias(n) for n, e in inputs.items()]) if inputs else df
    part = [*keys, bucket]
    order_cols = [col(o) for o in order]
    w = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(UNBOUNDED, 0)

    local = []
    blocks = []
    if count:
        local.append(F.count(F.lit(1)).over(w).alias("_lc"))
        blocks.append(F.count(F.lit(1)).alias("_bc"))
    for out in sums:
        local.append(F.sum(f"_is_{out}").over(w).alias(f"_ls_{out}"))
        blocks.append(F.sum(f"_is_{out}").alias(f"_bs_{out}"))
    for out in maxes:
        local.append(F.max(f"_ix_{out}").over(w).alias(f"_lx_{out}"))
        blocks.append(F.max(f"_ix_{out}").alias(f"_bx_{out}"))
    for out in mins:
        local.append(F.min(f"_in_{out}").over(w).alias(f"_ln_{out}"))
        blocks.append(F.min(f"_in_{out}").alias(f"_bn_{out}"))
    order_key = F.struct(*order_cols)
    for out in lasts:
        c = F.col(f"_il_{out}")
        local.append(F.last(c, ignorenulls=True).over(w).alias(f"_ll_{out}"))
        blocks.append(F.max_by(c, F.when(c.isNotNull(), order_key)).alias(f"_bl_{out}"))

    loc = d0.select("*", *local)
    # `loc` is already clustered by (keys, bucket), so this aggregate needs no shuffle.
    per_bucket = loc.groupBy(*part).agg(*blocks)
    wb = (Window.partitionBy(*keys) if keys else Window).orderBy(bucket).rowsBetween(UNBOUNDED, -1)
    offs = []
    if count:
        offs.append(F.coalesce(F.sum("_bc").over(wb), F.lit(0)).alias("_oc"))
    for out in sums:
        offs.append(F.sum(f"_bs_{out}").over(wb).alias(f"_os_{out}"))
    for out in maxes:
        offs.append(F.max(f"_bx_{out}").over(wb).alias(f"_ox_{out}"))
    for out in mins:
        offs.append(F.min(f"_bn_{out}").over(wb).alias(f"_on_{out}"))
    for out in lasts:
        offs.append(F.last(f"_bl_{out}", ignorenulls=True).over(wb).alias(f"_ol_{out}"))
    offsets = per_bucket.select(*part, *offs)

    joined = loc.join(offsets, part, "inner")
    result = [F.col(c) for c in base]
    if count:
        result.append((F.col("_lc") + F.col("_oc")).alias(count))
    for out in sums:
        result.append(add_nullable(F.col(f"_ls_{out}"), F.col(f"_os_{out}")).alias(out))
    for out in maxes:
        result.append(F.greatest(F.col(f"_lx_{out}"), F.col(f"_ox_{out}")).alias(out))
    for out in mins:
        result.append(F.least(F.col(f"_ln_{out}"), F.col(f"_on_{out}")).alias(out))
    for out in lasts:
        result.append(F.coalesce(F.col(f"_ll_{out}"), F.col(f"_ol_{out}")).alias(out))
    return joined.select(*result)


#: Windows of up to so many rows are added up row by row; longer ones from two parts.
SHORT_WINDOW = 64


class Blocked:
    """A numbered series split into blocks of ``block_rows`` rows per key.

    Each block is preceded by copies of the ``halo`` rows before it, so a window
    ``rowsBetween(-halo, 0)`` over :attr:`window` sees exactly the rows it would see
    over the whole series. Call :meth:`finish` to drop the copies.

    :meth:`total`, :meth:`mean`, :meth:`deviation`, :meth:`highest`, :meth:`lowest` and
    :meth:`count` are columns over the last ``n`` rows, for use in :meth:`select`. Where
    ``n`` is large, every ``n`` rows make a stretch with running values from its start and
    from its end. A window covers the end of one stretch and the start of the next, so two
    running values give it, and its cost does not depend on ``n``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], rn: str = "rn", halo: int = 0,
                 block_rows: int = DEFAULT_BLOCK_ROWS):
        if halo > block_rows:
            raise ValueError("halo must not exceed block_rows")
        self.keys = list(keys)
        self.rn = rn
        self.block_rows = block_rows
        pos = F.expr(f"({rn} - 1) % {block_rows}")
        blk = F.expr(f"({rn} - 1) div {block_rows}")
        if halo > 0:
            copies = F.when(pos >= block_rows - halo, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
            d = df.select("*", F.explode(copies).alias("_copy"))
        else:
            d = df.withColumn("_copy", F.lit(0))
        self.df = d.withColumn("_blk", blk + F.col("_copy"))
        self.window = Window.partitionBy(*self.keys, "_blk").orderBy(rn)
        self._running: dict[int, dict[str, Column]] = {}
        self._framed: dict[tuple[str, int, int], Column] = {}

    def frame(self, lo: int, hi: int = 0) -> Window:
        return self.window.rowsBetween(lo, hi)

    def lag(self, c: str | Column, k: int = 1) -> Column:
        return F.lag(col(c), k).over(self.window)

    def _over(self, value: Column, n: int, gap: int = 0) -> Column:
        """The aggregate ``value`` over the window of ``n`` rows that ends ``gap`` rows before
        the current one. :meth:`select` works it out once, however many rules use it."""
        self._framed[str(value), n, gap] = value
        return F.col(f"_framed_{list(self._framed).index((str(value), n, gap))}")

    def _parts(self, value: Column, n: int, gap: int = 0) -> tuple[Column, Column]:
        """The aggregate ``value`` over the two parts of the window of ``n`` rows that ends
        ``gap`` rows before the current one; NULL for a part without rows."""
        running = self._running.setdefault(n, {})
        name = next((k for k, v in running.items() if str(v) == str(value)), f"_{n}_{len(running)}")
        running[name] = value
        start = self.lag(f"{name}_start", gap) if gap else F.col(f"{name}_start")
        end = F.when((F.col(self.rn) - gap) % n != 0, self.lag(f"{name}_end", n - 1 + gap))
        return start, end

    def select(self, *columns: str | Column) -> DataFrame:
        """Columns over the series, those of windows included."""
        d, own = self.df, self.df.columns
        d = d.select("*", *(v.over(self.frame(-(n - 1) - gap, -gap)).alias(f"_framed_{i}") for i, ((_, n, gap), v) in enumerate(self._framed.items())))
        for n, running in self._running.items():
            stretch = [*self.keys, "_blk", f"_{n}_stretch"]
            d = d.withColumn(stretch[-1], F.expr(f"({self.rn} - 1) div {n}"))
            for side, order in (("start", F.asc(self.rn)), ("end", F.desc(self.rn))):
                upto = Window.partitionBy(*stretch).orderBy(order).rowsBetween(UNBOUNDED, 0)
                d = d.select("*", *(v.over(upto).alias(f"{name}_{side}") for name, v in running.items()))
        return d.select(*(x for c in columns for x in (own if isinstance(c, str) and c == "*" else [c])))

    def total(self, c: str | Column, n: int) -> Column:
        """Sum of the last ``n`` rows, or of those there are."""
        if n <= SHORT_WINDOW:
            return self._over(F.sum(col(c)), n)
        return add_nullable(*self._parts(F.sum(col(c)), n))

    def count(self, c: str | Column, n: int) -> Column:
        """Number of non-NULL values in the last ``n`` rows."""
        if n <= SHORT_WINDOW:
            return self._over(F.count(col(c)), n)
        return add_nullable(*self._parts(F.count(col(c)), n))

    def mean(self, c: str | Column, n: int) -> Column:
        """Mean of the non-NULL values in the last ``n`` rows."""
        if n <= SHORT_WINDOW:
            return self._over(F.avg(col(c)), n)
        return F.try_divide(self.total(c, n), self.count(c, n))

    def deviation(self, c: str | Column, n: int) -> Column:
        """Sample standard deviation of the non-NULL values in the last ``n`` rows."""
        if n <= SHORT_WINDOW:
            return self._over(F.stddev_samp(col(c)), n)
        size, mean, spread = (self._parts(f(col(c)), n) for f in (F.count, F.avg, F.var_pop))
        both = size[0] * size[1] * (mean[0] - mean[1]) * (mean[0] - mean[1]) / (size[0] + size[1])
        squares = add_nullable(size[0] * spread[0], size[1] * spread[1]) + F.coalesce(both, F.lit(0.0))
        count = add_nullable(*size)
        return F.when(count > 1, F.sqrt(squares / (count - 1)))

    def highest(self, c: str | Column, n: int, gap: int = 0) -> Column:
        """Largest value of the ``n`` rows that end ``gap`` rows before the current one."""
        if n <= SHORT_WINDOW:
            return self._over(F.max(col(c)), n, gap)
        return F.greatest(*self._parts(F.max(col(c)), n, gap))

    def lowest(self, c: str | Column, n: int, gap: int = 0) -> Column:
        """Smallest value of the ``n`` rows that end ``gap`` rows before the current one."""
        if n <= SHORT_WINDOW:
            return self._over(F.min(col(c)), n, gap)
        return F.least(*self._parts(F.min(col(c)), n, gap))

    def finish(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("_copy") == 0).drop("_copy", "_blk")


def _settings(spark) -> tuple[int, int]:
    bucket_rows = int(spark.conf.get("tidemark.series.bucketRows", str(DEFAULT_BUCKET_ROWS)))
    block_rows = int(spark.conf.get("tidemark.series.blockRows", str(DEFAULT_BLOCK_ROWS)))
    return bucket_rows, block_rows


def once_per_seq(ticks: DataFrame) -> DataFrame:
    """Ticks with replays removed. Replayed rows are exact copies, so any one is kept;
    the aggregation combines copies on the map side before the shuffle."""
    return ticks.dropDuplicates(["seq"])


def tick_series(ticks: DataFrame, *, valid_only: bool = True, volume: bool = True,
                sums: Mapping[str, Column] | None = None,
                maxes: Mapping[str, Column] | None = None,
                previous: Mapping[str, Column] | None = None) -> DataFrame:
    """The per-symbol tick series: once per ``seq``, rows with a NULL, NaN or non-positive
    price dropped (unless ``valid_only`` is False), numbered ``rn`` from 1 per symbol in
    ``(ts, seq)`` order. Columns: symbol, ts, seq, price, volume, rn, plus one running
    (inclusive) sum per entry of ``sums``, one running maximum per entry of ``maxes``
    and the previous tick's value per entry of ``previous`` (output name -> expression
    over the tick; NULL on a symbol's first tick). A job that has no use for the volume
    leaves it out with ``volume``: dropped later, it would still be shuffled.

    One full-width shuffle: rows are clustered by ``(symbol, time bucket)``, where
    replays (exact copies, so same symbol and time) meet and are dropped next to each
    other in ``(ts, seq)`` order, and each bucket is numbered and summed locally. The
    offsets come from the last tick of every bucket, bucket widths from a narrow
    aggregation with map-side combining."""
    spark = ticks.sparkSession
    bucket_rows, _ = _settings(spark)
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    previous = dict(previous or {})
    own = ["ts", "seq", "price", *["volume"] * volume]
    t = ticks.select("symbol", *own)
    if valid_only:
        t = t.where(valid_price("price"))
    # The join below drops ticks without a bucket on one side only; dropped here, both sides
    # stay alike and share the shuffle.
    t = density_buckets(t, ["symbol"], "ts", target_rows=bucket_rows).where(F.col("_bucket").isNotNull())
    t = t.select("*", *[e.alias(f"_in_{n}") for n, e in {**sums, **maxes, **previous}.items()])
    part = ["symbol", "_bucket"]
    w = Window.partitionBy(*part).orderBy("ts", "seq")
    upto = w.rowsBetween(UNBOUNDED, 0)
    local = (t.repartition(*part)
             .withColumn("_dup", F.coalesce(F.lag("seq").over(w) == F.col("seq"), F.lit(False)))
             .where(~F.col("_dup"))
             .select("*", F.count(F.lit(1)).over(upto).alias("_lc"),
                     *[F.sum(f"_in_{n}").over(upto).alias(f"_ls_{n}") for n in sums],
                     *[F.max(f"_in_{n}").over(upto).alias(f"_lx_{n}") for n in maxes],
                     *[F.lag(f"_in_{n}").over(w).alias(f"_lp_{n}") for n in previous]))
    # A bucket's totals are the running values of its last tick. Taking that tick whole
    # keeps both uses of `local` on the same columns, so they share one shuffle.
    tick = [c for c in local.columns if c not in part and c != "_dup"]
    per_bucket = local.groupBy(*part).agg(F.max_by(F.struct(*tick), "_lc").alias("_end")).select(
        *part, F.col("_end._lc").alias("_bc"),
        *[F.col(f"_end._ls_{n}").alias(f"_bs_{n}") for n in sums],
        *[F.col(f"_end._lx_{n}").alias(f"_bx_{n}") for n in maxes],
        *[F.col(f"_end._in_{n}").alias(f"_bl_{n}") for n in previous])
    wb = Window.partitionBy("symbol").orderBy("_bucket").rowsBetween(UNBOUNDED, -1)
    offsets = per_bucket.select(*part, F.coalesce(F.sum("_bc").over(wb), F.lit(0)).alias("_oc"),
                                *[F.sum(f"_bs_{n}").over(wb).alias(f"_os_{n}") for n in sums],
                                *[F.max(f"_bx_{n}").over(wb).alias(f"_ox_{n}") for n in maxes],
                                *[F.lag(f"_bl_{n}").over(Window.partitionBy("symbol").orderBy("_bucket"))
                                  .alias(f"_op_{n}") for n in previous])
    out = local.join(offsets, part, "inner")
    return out.select("symbol", *own, (F.col("_lc") + F.col("_oc")).alias("rn"),
                      *[add_nullable(F.col(f"_ls_{n}"), F.col(f"_os_{n}")).alias(n) for n in sums],
                      *[F.greatest(F.col(f"_lx_{n}"), F.col(f"_ox_{n}")).alias(n) for n in maxes],
                      *[F.when(F.col("_lc") == 1, F.col(f"_op_{n}")).otherwise(F.col(f"_lp_{n}")).alias(n)
                        for n in previous])


def blocked(series: DataFrame, halo: int, keys: Sequence[str] = ("symbol",), rn: str = "rn") -> Blocked:
    """:class:`Blocked` view of a numbered series with the session's block size."""
    _, block_rows = _settings(series.sparkSession)
    return Blocked(series, keys, rn=rn, halo=halo, block_rows=max(block_rows, halo))


def daily_series(daily_closes: DataFrame) -> DataFrame:
    """Daily closes once per (ticker, trade_date). ``close`` is NULL where the stored
    close is NULL, NaN or non-positive (a missing value whose row still counts)."""
    d = daily_closes.select("ticker", "trade_date", "close").dropDuplicates(["ticker", "trade_date"])
    return d.withColumn("close", F.when(valid_price("close"), F.col("close")))


def daily_window() -> Window:
    """Per-ticker window in date order. A ticker's series is bounded by the fixed
    calendar of the store, so one task per ticker is safe."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def panel(daily_closes: DataFrame, valid_only: bool = True) -> DataFrame:
    """Every ticker against every trade date present in the store, with ``close`` NULL
    where the ticker has no close that day (before listing and after delisting
    included). With ``valid_only`` a NaN, NULL or non-positive close is NULL; otherwise
    only NaN becomes NULL.

    The date list is bounded by the store's fixed calendar; it is gathered into one
    array, attached to each ticker and exploded, so every ticker row generates its own
    panel rows."""
    d = daily_series(daily_closes) if valid_only else raw_close(daily_closes)
    dates = d.select("trade_date").distinct().agg(F.sort_array(F.collect_list("trade_date")).alias("_dates"))
    tickers = d.select("ticker").distinct()
    grid = tickers.crossJoin(F.broadcast(dates)).select("ticker", F.explode("_dates").alias("trade_date"))
    return grid.join(d, ["ticker", "trade_date"], "left")


def raw_close(daily_closes: DataFrame) -> DataFrame:
    """Closes once per (ticker, trade_date) with NaN turned into NULL, otherwise as stored."""
    d = daily_closes.select("ticker", "trade_date", "close").dropDuplicates(["ticker", "trade_date"])
    return d.withColumn("close", nan_to_null("close"))
