"""Numeric column expressions that keep ANSI mode on and NULLs where pandas gives NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 2) -> Column:
    """The double nearest to rint(x * 10^d) / 10^d: binary product, halves to even.

    For 1.015 this gives 1.01 (the product is 101.49999...), as NumPy does,
    where Spark's ``round``/``bround`` work on the decimal text and give 1.02.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column, digits: int) -> Column:
    """Decimal half-up rounding of a double (Spark's ``round``)."""
    return F.round(c, digits)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that every aggregate skips it."""
    return F.when(~F.isnan(c), c)


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b as DOUBLE; NULL when an operand is NULL or b is 0."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def truncate_to_int(c: Column) -> Column:
    """Cast to INT truncating toward zero; NaN, NULL and out-of-range give NULL."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d.try_cast("int"))


def clamp(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL (``greatest`` alone would fill it)."""
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(c.isNotNull(), out)
