"""Performance and risk metrics: return distributions, volatility, beta, drawdowns.

Per-key aggregates here are plain ``groupBy`` aggregations with map-side partial
aggregation, so a busy key costs no more than its share of the scan. The exact
quantile keeps a value -> count map per key, whose size is bounded by the number of
distinct returns rather than by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div
from tidemark.operators.indicators import simple_return
from tidemark.operators.series import blocked


def tick_returns(series: DataFrame) -> DataFrame:
    """The series with ``ret`` = price / previous price - 1 (NULL on the first row).
    A series built with the previous price (``prev_price``, see
    :func:`tidemark.operators.series.tick_series`) needs no further shuffle."""
    if "prev_price" in series.columns:
        return series.withColumn("ret", F.try_divide(F.col("price"), F.col("prev_price")) - F.lit(1.0))
    b = blocked(series, halo=1)
    return b.finish(b.df.withColumn("ret", simple_return(b)))


#: Bands to each doubling of a value's size.
BANDS = 16


def _near_quantile(d: DataFrame, keys: list[str], q: float) -> tuple[DataFrame, DataFrame]:
    """The rows of ``d`` (keys, ``_v``) whose value may be a key's ``q`` quantile, and per key
    its number of rows ``_n`` and of those left out ``_below`` the kept ones. Values are
    counted in narrow bands of like size; those with a wanted rank are kept whole."""
    # Zero has no logarithm and lies between the bands of negative and positive values.
    band = F.coalesce(F.signum("_v") * (F.rint(F.log2(F.abs("_v")) * BANDS) + F.lit(2000.0 * BANDS)), F.lit(0.0))
    counts = d.groupBy(*keys, band.alias("_band")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys)
    end = F.sum("_c").over(w.orderBy("_band").rowsBetween(Window.unboundedPreceding, 0))
    counts = counts.select(*keys, "_band", (end - F.col("_c")).alias("_start"), end.alias("_end"), F.sum("_c").over(w).alias("_n"))
    pos = F.lit(q) * (F.col("_n") - 1)
    wanted = counts.where((F.floor(pos) < F.col("_end")) & (F.ceil(pos) >= F.col("_start"))).groupBy(*keys).agg(
        F.first("_n").alias("_n"), F.min("_start").alias("_below"), F.min("_band").alias("_from"), F.max("_band").alias("_to")).checkpoint()
    kept = d.join(F.broadcast(wanted), keys).where(band.between(F.col("_from"), F.col("_to"))).select(*keys, "_v")
    return kept, wanted.select(*keys, "_n", "_below")


def exact_quantile(values: DataFrame, keys: list[str], v: str, q: float, name: str = "var", stored: bool = False) -> DataFrame:
    """Per key, the exact ``q`` quantile of ``v`` (NULL and NaN ignored) with linear
    interpolation between the order statistics at ``floor`` and ``ceil`` of
    ``q * (n - 1)``, as ``percentile`` and ``quantile_cont`` define it.

    A plain ``percentile`` aggregate keeps every distinct value of a key in one task,
    which a busy key cannot afford. Here equal values are counted first, so one that makes
    up most of a key is a single row. The distinct values are range-partitioned by
    ``(keys, v)`` - a busy key spreads over many partitions - and checkpointed with
    their partition number, so both uses below see the same partitions. The count per
    (partition, key) gives each partition's rank offset within its key; running counts
    inside a partition give the ranks of a value, and only the values at the two wanted
    ranks per key are kept.

    ``stored`` says that ``values`` are cheap to read twice: a first reading then finds the
    few values near the quantile, and only those are sorted."""
    d = values.where(F.col(v).isNotNull() & ~F.isnan(v)).select(*keys, F.col(v).cast("double").alias("_v"))
    if stored:
        d, left_out = _near_quantile(d, keys, q)
    d = d.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_w"))
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = d.repartitionByRange(parts, *keys, "_v").withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_pid", *keys).agg(F.sum("_w").alias("_c"))
    wk = Window.partitionBy(*keys).orderBy("_pid")
    offsets = counts.select(
        "_pid", *keys, "_c",
        F.coalesce(F.sum("_c").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_c").over(wk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"))
    if stored:
        offsets = offsets.drop("_n").join(F.broadcast(left_out), keys).withColumn("_off", F.col("_off") + F.col("_below"))
    pos = F.lit(q) * (F.col("_n") - 1)
    offsets = offsets.select("_pid", *keys, "_off", F.floor(pos).alias("_lo"), F.ceil(pos).alias("_hi"),
                             (pos - F.floor(pos)).alias("_frac"), "_c")
    # Only partitions that hold a wanted rank are numbered.
    offsets = offsets.where((F.col("_lo") < F.col("_off") + F.col("_c")) & (F.col("_hi") >= F.col("_off")))
    wl = Window.partitionBy("_pid", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.join(offsets, ["_pid", *keys]).withColumn("_end", F.col("_off") + F.sum("_w").over(wl))
    at_lo, at_hi = ((F.col(r) < F.col("_end")) & (F.col(r) >= F.col("_end") - F.col("_w")) for r in ("_lo", "_hi"))
    out = local.where(at_lo | at_hi).groupBy(*keys).agg(
        F.max_by("_v", F.when(at_lo, F.lit(1))).alias("_vlo"),
        F.max_by("_v", F.when(at_hi, F.lit(1))).alias("_vhi"),
        F.first("_frac").alias("_frac"))
    return out.select(*keys, (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias(name))


def quantile_and_shortfall(returns: DataFrame, keys: list[str], r: str = "ret", q: float = 0.05,
                           shortfall: bool = True) -> DataFrame:
    """Per key: ``var`` = exact ``q`` quantile of ``r`` with linear interpolation (sign
    kept), and ``es`` = mean of the values at or below it."""
    rr = returns.where(F.col(r).isNotNull())
    var = exact_quantile(rr, keys, r, q)
    if not shortfall:
        return var
    es = (rr.join(var, keys).groupBy(*keys)
          .agg(F.first("var").alias("var"), F.avg(F.when(F.col(r) <= F.col("var"), F.col(r))).alias("es")))
    return es


def approx_quantile(returns: DataFrame, keys: list[str], r: str = "ret", q: float = 0.05,
                    accuracy: int = 10_000) -> DataFrame:
    """Per key, an approximate ``q`` quantile that is one of the values, with rank error
    at most n / accuracy. State is a fixed-size sketch per key."""
    return (returns.where(F.col(r).isNotNull()).groupBy(*keys)
            .agg(F.percentile_approx(F.col(r), q, accuracy).alias("var")))


def volatility(returns: DataFrame, keys: list[str], r: str = "ret") -> DataFrame:
    """Sample deviation of all returns per key, not annualised (NULL under 2 values)."""
    return returns.groupBy(*keys).agg(F.stddev_samp(F.col(r)).alias("volatility"))


def running_peak_drawdown(series: DataFrame) -> DataFrame:
    """Tick series with ``peak`` (highest price so far), ``dd_below`` = price/peak - 1
    and ``dd_from_peak`` = (peak - price)/peak. The running maximum is bucketed like
    the series numbering, so no task holds a whole symbol."""
    from tidemark.operators.series import density_buckets, running_totals
    spark = series.sparkSession
    target = int(spark.conf.get("tidemark.series.bucketRows", "1000000"))
    d = density_buckets(series, ["symbol"], "ts", target_rows=target)
    d = running_totals(d, ["symbol"], ["ts", "seq"], "_bucket", maxes={"peak": "price"}).drop("_bucket")
    return d.select("*", (F.col("price") / F.col("peak") - 1.0).alias("dd_below"),
                    ((F.col("peak") - F.col("price")) / F.col("peak")).alias("dd_from_peak"))


def max_drawdown(series: DataFrame) -> DataFrame:
    """Per symbol, the minimum of price / running peak - 1 (0 when prices never fall)."""
    return running_peak_drawdown(series).groupBy("symbol").agg(F.min("dd_below").alias("max_drawdown"))


def benchmark_symbol(series: DataFrame, instruments: DataFrame) -> DataFrame:
    """One-row table: the ETF of the instrument master with the most series rows
    (ties: smallest symbol). A top-1 over a per-symbol count."""
    counts = series.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    etfs = instruments.where(F.col("type") == "ETF").select("symbol")
    return counts.join(etfs, "symbol").orderBy(F.desc("_n"), "symbol").limit(1).select(F.col("symbol").alias("bench"))


def paired_returns(returns: DataFrame, bench: DataFrame, include_benchmark: bool = False) -> DataFrame:
    """Each symbol's i-th return paired with the benchmark's i-th return (timestamps
    ignored), up to the shorter count. Returns must carry ``rn`` (row number of the
    price); return i belongs to row i + 1. The benchmark side is joined by ordinal, so
    each ordinal's task holds at most one row per symbol. With ``include_benchmark`` the
    benchmark is paired with itself too."""
    r = returns.where(F.col("ret").isNotNull()).select("symbol", (F.col("rn") - 1).alias("ordinal"), "ret")
    b1 = F.broadcast(bench)
    bench_r = r.join(b1, r.symbol == b1.bench).select("ordinal", F.col("ret").alias("r_bench"))
    others = r if include_benchmark else r.join(b1, r.symbol == b1.bench, "left_anti")
    return others.join(bench_r, "ordinal").select("symbol", "ordinal", F.col("ret").alias("r"), "r_bench")


def beta(pairs: DataFrame) -> DataFrame:
    """Per symbol: number of pairs and sample covariance / sample variance of the
    benchmark over the pairs; NULL under 2 pairs or with zero variance."""
    return pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("pairs"),
        safe_div(F.covar_samp("r", "r_bench"), F.var_samp("r_bench")).alias("beta"))
