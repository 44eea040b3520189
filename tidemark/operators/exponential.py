"""Exponential means without a loop over rows.

The recurrence ``y = a * y_before + b`` of an exponential mean is a running sum once every
term is divided by how much it has decayed since the series began. That decay soon leaves
the range of a number, so the running sum starts anew each time it has reached ``e**SPAN``.
What came before then counts through the last stretch alone: older ones are below the last
digit of any number.

For the same reason a busy key can be cut into blocks: a mean that starts :func:`reach`
rows early doesn't differ from one that starts at the first row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.series import UNBOUNDED

#: Decay, as a power of e, after which the running sum starts anew.
SPAN = 600.0
#: What has decayed by this power of e is below the last digit of what follows.
FORGOTTEN = 40.0


def reach(*spans: float) -> int:
    """Rows that means of these spans, each over the one before, look back."""
    return sum(math.ceil(FORGOTTEN / math.log((s + 1) / (s - 1))) if s > 1 else 1 for s in spans)


def exponential_mean(series: DataFrame, keys: list[str], order: str, value: str, span: float, out: str) -> DataFrame:
    """Add ``out``, the exponential mean of ``value`` with ``alpha = 2 / (span + 1)`` per
    ``keys`` in ``order``.

    The first value starts the mean. A row without a value holds it, and after ``g`` such
    rows the next value meets what is left of the mean's weight:
    ``y = (d * y_before + alpha * x) / (d + alpha)`` with ``d = (1 - alpha)**(g + 1)``."""
    if span < 1:
        raise ValueError("span must be 1 or more")
    alpha = 2.0 / (span + 1.0)
    temporary = ["_row", "_base", "_last", "_decay", "_gain", "_age", "_sum", "_ends", "_before"]
    own = Window.partitionBy(*keys).orderBy(order)
    upto, earlier = own.rowsBetween(UNBOUNDED, 0), own.rowsBetween(UNBOUNDED, -1)
    x = F.col(value)
    d = series.withColumn("_row", F.row_number().over(own)).select("*", F.first(value, ignorenulls=True).over(upto).alias("_base"),
                                                                  F.last(F.when(x.isNotNull(), F.col("_row")), ignorenulls=True).over(earlier).alias("_last"))
    # Of the weight of earlier values and of this one, which add up to one.
    left = F.greatest(F.pow(F.lit(1.0 - alpha), F.col("_row") - F.col("_last")), F.lit(1e-290))
    counts = x.isNotNull() & F.col("_last").isNotNull()
    # Values are taken from the first one, so a constant series has exactly its own mean.
    d = d.select("*", F.sum(F.when(counts, F.log1p(alpha / left)).otherwise(0.0)).over(upto).alias("_decay"),
                 F.when(counts, alpha / (left + alpha) * (x - F.col("_base"))).otherwise(0.0).alias("_gain"))
    d = d.withColumn("_age", F.floor(F.col("_decay") / SPAN))
    grown = F.exp(F.col("_decay") - F.col("_age") * SPAN)
    d = d.withColumn("_sum", F.sum(F.col("_gain") * grown).over(Window.partitionBy(*keys, "_age").orderBy(order).rowsBetween(UNBOUNDED, 0)))
    aged = Window.partitionBy(*keys).orderBy("_age", order)
    d = d.withColumn("_ends", F.when(F.lead("_age").over(aged) != F.col("_age"), F.struct("_sum", "_age")))
    d = d.withColumn("_before", F.last("_ends", ignorenulls=True).over(aged.rowsBetween(UNBOUNDED, -1)))
    before = F.coalesce(F.col("_before._sum") * F.exp(F.col("_before._age") * SPAN - F.col("_decay")), F.lit(0.0))
    return d.withColumn(out, F.col("_base") + F.col("_sum") / grown + before).drop(*temporary)


def macd(series: DataFrame, keys: list[str], order: str, value: str, fast: float = 12, slow: float = 26, signal: float = 9) -> DataFrame:
    """Add ``line``, the fast exponential mean less the slow one, and ``signal_line``, the
    exponential mean of that."""
    d = exponential_mean(series, keys, order, value, fast, "_fast")
    d = exponential_mean(d, keys, order, value, slow, "_slow")
    d = d.withColumn("line", F.col("_fast") - F.col("_slow")).drop("_fast", "_slow")
    return exponential_mean(d, keys, order, "line", signal, "signal_line")
