"""Cleaning operators: coercion, casts, trimming, range rules, imputation, dedup, rounding.

Fitted operators compute their statistics in one distributed aggregate and apply
them as literals, so the apply step is a narrow projection inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tabprep.functions.numeric import clamp, round_half_even, truncate_to_int
from tabprep.functions.text import parse_decimal, strip_spaces, strip_whitespace
from tabprep.operators import stats


def _replace(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place, keeping column order, in one projection."""
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def columns_of_type(df: DataFrame, types: tuple) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Text that is not a plain decimal number becomes NULL; others become DOUBLE."""
    return _replace(df, {c: parse_decimal(F.col(c)) for c in cols})


def cast_float_to_int(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Cast FLOAT (default: every FLOAT column) to INT, truncating; NaN/out of range to NULL."""
    cols = columns_of_type(df, (FloatType,)) if cols is None else cols
    return _replace(df, {c: truncate_to_int(F.col(c)) for c in cols})


def cast_columns(df: DataFrame, from_types: tuple, to_type: str) -> DataFrame:
    """Cast every column of the given types; numbers cast to integers truncate toward zero.

    Values that do not fit (and NaN) become NULL instead of failing the job.
    """
    cols = columns_of_type(df, from_types)
    if to_type in ("int", "bigint", "smallint", "tinyint"):
        return _replace(df, {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).try_cast(to_type)) for c in cols})
    return _replace(df, {c: F.col(c).try_cast(to_type) for c in cols})


def trim_strings(df: DataFrame, cols: Sequence[str] | None = None, unicode: bool = True) -> DataFrame:
    """Strip every string column: all Unicode white space, or only spaces (U+0020)."""
    cols = columns_of_type(df, (StringType,)) if cols is None else cols
    fn = strip_whitespace if unicode else strip_spaces
    return _replace(df, {c: fn(F.col(c)) for c in cols})


def replace_invalid(
    df: DataFrame,
    col: str,
    invalid: Callable[[Column], Column],
    valid: Callable[[Column], Column],
    method: str = "linear",
) -> DataFrame:
    """Replace invalid values by the median of valid ones; NULL stays NULL.

    ``method`` 'linear' interpolates the median, 'element' takes the smallest
    value with at least half of the valid values at or below it.
    """
    c = F.col(col)
    m = stats.medians(df.select(F.when(valid(c), c).alias(col)), [col], method)[col]
    return _replace(df, {col: F.when(c.isNotNull() & invalid(c), F.lit(m)).otherwise(c)})


def impute_median(df: DataFrame, cols: Sequence[str], method: str = "linear") -> DataFrame:
    """Fill NULL with each column's exact median; an all-NULL column stays NULL."""
    m = stats.medians(df, cols, method)
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(m[c]).cast("double")) for c in cols})


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULL with each column's mean, widened to DOUBLE first (no truncation)."""
    m = stats.means(df, cols)
    return _replace(df, {c: F.coalesce(F.col(c).cast("double"), F.lit(m[c]).cast("double")) for c in cols})


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULL with the most frequent non-NULL value (smallest on ties)."""
    m = stats.modes(df, cols)
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(m[c]).cast(df.schema[c].dataType)) for c in cols})


def impute_constant(df: DataFrame, cols: Sequence[str], value="missing") -> DataFrame:
    """Fill NULL with a constant; existing values, blank text included, stay."""
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def null_out_of_range(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Values outside [lo, hi] (either bound optional, both inclusive) become NULL."""
    exprs = {}
    for c, (lo, hi) in bounds.items():
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (F.col(c) >= F.lit(lo))
        if hi is not None:
            ok = ok & (F.col(c) <= F.lit(hi))
        exprs[c] = F.when(ok, F.col(c))
    return _replace(df, exprs)


def clip(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Clamp into [lo, hi]; NULL stays NULL."""
    return _replace(df, {c: clamp(F.col(c), lo, hi) for c, (lo, hi) in bounds.items()})


def repair_flags(df: DataFrame, cols: Sequence[str], strategy: str = "mode", max_valid: float = 1.0) -> DataFrame:
    """Missing values and codes above ``max_valid`` become the fill of the valid values.

    ``strategy`` 'mode' fills with the most frequent valid value (smaller on ties),
    'median' with the interpolated median of the valid values. A column without
    valid values is left as it is.
    """
    valid = df.select(*[F.when(F.col(c) <= F.lit(max_valid), F.col(c)).alias(c) for c in cols])
    fill = stats.modes(valid, cols) if strategy == "mode" else stats.medians(valid, cols)
    exprs = {}
    for c in cols:
        if fill[c] is None:
            continue
        bad = F.col(c).isNull() | (F.col(c) > F.lit(max_valid))
        exprs[c] = F.when(bad, F.lit(fill[c]).cast("double")).otherwise(F.col(c))
    return _replace(df, exprs)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None, nan_is_missing: bool = True) -> DataFrame:
    """Drop rows with NULL in any (or any listed) column; NaN in float columns counts too."""
    cols = list(df.columns) if subset is None else list(subset)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if nan_is_missing and isinstance(df.schema[c].dataType, (FloatType, DoubleType)):
            cond = cond & ~F.isnan(F.col(c))
    return df.where(cond)


def zscore_filter(
    df: DataFrame, cols: Sequence[str], factor: float = 3.0, tol: float = 0.01, sequential: bool = True
) -> DataFrame:
    """Keep rows with abs(x - mean) / sample_sd < factor + tol.

    Sequential mode takes each column's mean and sd over the survivors of the
    previous column (the result depends on column order); a constant column
    removes nothing. Each step's bounds are two numbers collected as literals.
    """
    cut = factor + tol
    if not sequential:
        row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
        cond = F.lit(True)
        for c in cols:
            m, s = row[f"m_{c}"], row[f"s_{c}"]
            if s is not None and s > 0:
                cond = cond & (F.abs(F.col(c) - F.lit(m)) / F.lit(s) < F.lit(cut))
        return df.where(cond)
    out = df
    for c in cols:
        row = out.agg(F.avg(c).alias("m"), F.stddev_samp(c).alias("s")).first()
        if row["s"] is not None and row["s"] > 0:
            out = out.where(F.abs(F.col(c) - F.lit(row["m"])) / F.lit(row["s"]) < F.lit(cut))
    return out


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """First row per key in ``order_by`` order (NULL keys form one group).

    Written as ``min_by`` over a struct of the row, a partial aggregate: a key
    holding a large share of the rows is combined map-side instead of being
    sorted in one window partition.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order_by])
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_first"))
    return agg.select(*[F.col(c) for c in keys], *[F.col(f"_first.{c}").alias(c) for c in others]).select(*df.columns)


def round_columns(df: DataFrame, cols: Sequence[str], digits: int = 2) -> DataFrame:
    """Round to ``digits`` decimals: rint of the binary product, halves to even."""
    return _replace(df, {c: round_half_even(F.col(c), digits) for c in cols})
