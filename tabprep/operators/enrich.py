"""Enrichment: band (range) lookups, lookup-based imputation and key joins.

A band table maps an inclusive numeric range [lo, hi] (hi NULL = unbounded) to a
rate. Small band tables are compiled into one CASE expression, so the lookup stays
inside the scan's codegen stage with no join at all. Larger ones are joined through
equal stretches of the number line: a row only meets the bands of its own stretch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.functions.numeric import round_half_up

MAX_INLINE_BANDS = 256
#: Bands up to this number go to every task; more are shuffled to the rows.
MAX_BROADCAST_BANDS = 100_000


def load_bands(bands: DataFrame, source: int | None = None) -> list[dict]:
    """Band rows of one source as dicts, checked for size and overlap."""
    b = bands if source is None else bands.where(F.col("source") == F.lit(source))
    rows = [r.asDict() for r in b.limit(MAX_INLINE_BANDS + 1).collect()]
    if len(rows) > MAX_INLINE_BANDS:
        raise ValueError(f"band table exceeds {MAX_INLINE_BANDS} rows; use band_join")
    rows.sort(key=lambda r: r["lo"])
    for a, nxt in zip(rows, rows[1:]):
        if a["hi"] is None or a["hi"] >= nxt["lo"]:
            raise ValueError(f"overlapping bands {a} and {nxt}")
    return rows


def band_value(value: Column, bands: Sequence[dict], field: str) -> Column:
    """CASE over the bands: ``field`` of the band with lo <= value <= hi, else NULL."""
    out = None
    for b in bands:
        cond = value >= F.lit(b["lo"])
        if b["hi"] is not None:
            cond = cond & (value <= F.lit(b["hi"]))
        out = F.when(cond, F.lit(b[field])) if out is None else out.when(cond, F.lit(b[field]))
    return F.lit(None) if out is None else out


def band_lookup(df: DataFrame, value_col: str, bands: DataFrame, source: int, fields=("band_id", "rate")) -> DataFrame:
    """Add the listed fields of the band holding ``value_col`` (NULL without a match), for any number of bands."""
    own = bands.where(F.col("source") == F.lit(source))
    if len(own.limit(MAX_INLINE_BANDS + 1).collect()) > MAX_INLINE_BANDS:
        return band_join(df, value_col, bands, source, fields)
    rows = load_bands(own)
    v = F.col(value_col)
    return df.select("*", *[band_value(v, rows, f).alias(f) for f in fields])


def band_join(df: DataFrame, value_col: str, bands: DataFrame, source: int, fields=("band_id", "rate")) -> DataFrame:
    """Range join through as many equal stretches as there are bands.

    Each band is listed under every stretch that it reaches into. As bands never overlap, which is
    checked, that at most doubles their number.
    """
    own = bands.where(F.col("source") == F.lit(source))
    n, low, high = own.agg(F.count(F.lit(1)), F.min("lo").cast("double"), F.max(F.greatest("lo", "hi")).cast("double")).first()
    width = ((high - low) / n if n else 0.0) or 1.0

    def stretch(value: Column) -> Column:
        return F.floor(F.least(F.greatest((value.cast("double") - (low or 0.0)) / width, F.lit(-1.0)), F.lit(float(n)))).cast("long")

    last = F.when(F.col("hi").isNull(), F.lit(n).cast("long")).otherwise(stretch(F.col("hi")))
    listed = own.select(
        F.explode(F.sequence(stretch(F.col("lo")), last)).alias("_stretch"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), *fields
    )
    before = F.lag(F.struct("_lo", "_hi")).over(Window.partitionBy("_stretch").orderBy("_lo"))
    overlap = listed.withColumn("_before", before).where("_before is not null and (_before._hi is null or _before._hi >= _lo)")
    if not overlap.isEmpty():
        raise ValueError(f"overlapping bands, such as {overlap.select('_before', '_lo', '_hi').first()}")
    v = F.col(value_col)
    cond = (stretch(v) == F.col("_stretch")) & (v >= F.col("_lo")) & (F.col("_hi").isNull() | (v <= F.col("_hi")))
    return df.join(F.broadcast(listed) if n <= MAX_BROADCAST_BANDS else listed, cond, "left").drop("_stretch", "_lo", "_hi")


def adjusted_band_rate(
    value: Column, group: Column, bands: Sequence[dict], digits: int | None = 3, strict_group: bool = True
) -> Column:
    """``adjusted_rate`` of the band that holds ``value``."""
    return adjusted_rate(band_value(value, bands, "rate"), band_value(value, bands, "male_ratio"), group, digits, strict_group)


def adjusted_rate(rate: Column, ratio: Column, group: Column, digits: int | None = 3, strict_group: bool = True) -> Column:
    """``rate`` scaled by ``ratio`` for group 1.

    With ``strict_group`` a group other than 0 or 1 gives NULL; otherwise it
    gets the unscaled rate. ``digits`` rounds the scaled rate half up.
    """
    scaled = rate * ratio
    if digits is not None:
        scaled = round_half_up(scaled, digits)
    if strict_group:
        return F.when(group == F.lit(0), rate).when(group == F.lit(1), scaled)
    return F.when(group == F.lit(1), scaled).otherwise(rate)


def observed_or_estimate(observed: Column, estimate: Column, valid=(0, 1), default: float | None = None) -> Column:
    """Keep an observed valid value, else the estimate (else ``default``)."""
    est = estimate if default is None else F.coalesce(estimate, F.lit(default))
    return F.when(observed.isin(*valid), observed.cast("double")).otherwise(est.cast("double"))


MAX_BROADCAST_LOOKUP = 1_000_000


def enrich_outer(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Full outer equi-join keeping both keys and the unmatched rows of both sides.

    A lookup of at most ``MAX_BROADCAST_LOOKUP`` rows (checked) is joined without
    shuffling the large side: a broadcast left join keeps every row of ``df``, and
    the lookup rows whose key no row of ``df`` holds are appended with NULL
    ``df`` columns. ``df``'s keys are reduced to their distinct values by a
    partial aggregate first, so a key held by most rows never lands in one task.
    A larger lookup falls back to Spark's sort-merge full outer join.
    """
    n = lookup.limit(MAX_BROADCAST_LOOKUP + 1).count()
    if n > MAX_BROADCAST_LOOKUP:
        return df.join(lookup, df[left_on] == lookup[right_on], "full")
    matched = df.join(F.broadcast(lookup), df[left_on] == lookup[right_on], "left")
    keys = df.where(F.col(left_on).isNotNull()).select(F.col(left_on).alias("_key")).distinct()
    lookup_keys = lookup.select(F.col(right_on).alias("_key")).distinct()
    # at most n rows: the df keys that the lookup also holds
    hit = keys.join(F.broadcast(lookup_keys), "_key", "left_semi")
    unmatched = lookup.join(F.broadcast(hit), lookup[right_on] == hit["_key"], "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True).select(*df.columns, *lookup.columns)


def attach_features(base: DataFrame, features: DataFrame, key: Sequence[str], keep_all: bool = False) -> DataFrame:
    """Side-by-side columns of two tables, aligned on a key rather than on row position.

    Rows of ``base`` without features are left out, or have NULLs with ``keep_all``.
    """
    return base.join(features, list(key), "left" if keep_all else "inner")
