"""Running products and their peaks over long series, split by time bucket.

A compounded value curve ``v = product(1 + r)`` and its running peak feed drawdowns.
Factors may be zero or negative, so logarithms cannot be used; instead each bucket's
local running product is scaled by the product of all earlier buckets, and the peak
entering a bucket is the maximum of the earlier buckets' scaled extremes (a negative
scale turns a bucket's local minimum into its maximum).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def running_product_peak(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                         factors: Mapping[str, str]) -> DataFrame:
    """Add ``v_<name>`` = running product and ``peak_<name>`` = its running maximum for every
    ``factors`` entry (name -> column of factors), all in one pass."""
    keys, names = list(keys), list(factors)
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(UNBOUNDED, 0)
    loc = df.select("*", *(F.product(F.col(factors[n])).over(w).alias(f"_lp_{n}") for n in names))
    loc = loc.select("*", *(f(f"_lp_{n}").over(w).alias(f"_l{kind}_{n}") for n in names for kind, f in (("max", F.max), ("min", F.min))))
    blocks = loc.groupBy(*part).agg(*(c for n in names for c in (
        F.product(F.col(factors[n])).alias(f"_bp_{n}"), F.max(f"_lp_{n}").alias(f"_bmax_{n}"), F.min(f"_lp_{n}").alias(f"_bmin_{n}"))))
    wb = (Window.partitionBy(*keys) if keys else Window).orderBy(bucket).rowsBetween(UNBOUNDED, -1)
    blocks = blocks.select("*", *(F.coalesce(F.product(f"_bp_{n}").over(wb), F.lit(1.0)).alias(f"_off_{n}") for n in names))

    def scaled(n: str, kind: str) -> Column:
        """The highest value of the whole curve, from the extremes of a stretch of it."""
        off = F.col(f"_off_{n}")
        return F.when(off >= 0, off * F.col(f"_{kind}max_{n}")).otherwise(off * F.col(f"_{kind}min_{n}"))

    blocks = blocks.select(*part, *(f"_off_{n}" for n in names), *(scaled(n, "b").alias(f"_gmax_{n}") for n in names))
    offsets = blocks.select(*part, *(f"_off_{n}" for n in names), *(F.max(f"_gmax_{n}").over(wb).alias(f"_opeak_{n}") for n in names))
    joined = loc.join(offsets, part, "inner")
    return joined.select(*df.columns, *(c for n in names for c in (
        (F.col(f"_off_{n}") * F.col(f"_lp_{n}")).alias(f"v_{n}"), F.greatest(f"_opeak_{n}", scaled(n, "l")).alias(f"peak_{n}"))))
