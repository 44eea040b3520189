"""Column-level helpers shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_price(c: str | Column) -> Column:
    """True for a usable price: not NULL, not NaN and above zero."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def usable(c: str | Column) -> Column:
    """The value when it is a valid price, else NULL."""
    return F.when(valid_price(c), col(c))


def units(c: str | Column, scale: int) -> Column:
    """A price with ``scale`` decimals as an exact integer count of its smallest unit.

    Signal rules compare prices with means and deviations; doing that in integers
    avoids last-bit differences flipping a comparison that is an exact tie. A price with
    more decimals stops the job: rounding it could turn a signal."""
    scaled = col(c) * F.lit(10 ** scale)
    fits = F.abs(scaled - F.round(scaled)) < 1e-3
    error = F.raise_error(F.format_string(f"price %s has more than {scale} decimals", col(c)))
    return F.when(~fits, error).otherwise(F.round(scaled)).cast("long")


def exact(c: str | Column) -> Column:
    """A price as a decimal with twelve places, for sums and comparisons that must not
    depend on the order of additions. Prices of any precision fit, such as closes adjusted
    for splits; where they are equal up to that place they count as equal."""
    return col(c).cast("decimal(24,12)")


def safe_div(a: str | Column, b: str | Column) -> Column:
    """Division that gives NULL instead of failing or returning infinity on zero."""
    return F.try_divide(col(a), col(b))


def add_nullable(a: Column, b: Column) -> Column:
    """a + b where a NULL operand counts as absent (NULL only if both are)."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def fixed(c: str | Column, digits: int) -> Column:
    """Number printed with a fixed count of decimals."""
    return F.format_string(f"%.{digits}f", col(c))


def utc_date(c: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(col(c), F.current_timezone()))


def utc_text(c: str | Column, fmt: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> Column:
    """A timestamp printed as UTC wall-clock time with pattern ``fmt``, whatever the
    session's time zone."""
    return F.date_format(F.to_utc_timestamp(col(c), F.current_timezone()), fmt)
