"""Reproducible sampling and splitting keyed by row content.

Every row gets u = keyed_uniform(seed, key) (see ``tabprep.functions.random``):
the same seed and rows give the same sample on any partitioning, and a lost
executor recomputes the same values. Exact-count selections rank rows by u
without a global sort: u is cut into 2^20 equal-width buckets (u is uniform, so
a bucket holds about N / 2^20 rows), bucket totals form a table of at most
groups x 2^20 rows whose running sums give offsets, and only the one bucket per
group that straddles the cut is ranked with a window; every other row is
labelled from its bucket's offsets through a broadcast join, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.functions.random import key_text, keyed_uniform

DEFAULT_BUCKETS = 1 << 20


COPY_CHUNK = 1 << 16


def number_copies(df: DataFrame, name: str = "_copy", chunk: int = COPY_CHUNK) -> DataFrame:
    """Give identical rows a copy number 1..m so that each copy can be keyed on its own.

    Identical rows are first combined into one row with a count (a partial
    aggregate, safe for a row repeated very many times), then regenerated.
    A row repeated more than ``chunk`` times is regenerated in chunks that are
    spread over tasks first, so no task builds or emits a huge group alone;
    both branches read the same aggregation exchange.
    """
    cols = df.columns
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    small = g.where(F.col("_m") <= F.lit(chunk)).select(
        *cols, F.explode(F.sequence(F.lit(1), F.col("_m").cast("int"))).alias(name)
    )
    starts = g.where(F.col("_m") > F.lit(chunk)).select(
        *cols, "_m", F.explode(F.sequence(F.lit(0), ((F.col("_m") - 1) / F.lit(chunk)).cast("long"))).alias("_chunk")
    )
    # one row per chunk of a large group: spread the chunks, then expand each
    spread = starts.repartition(F.xxhash64(*cols, "_chunk"))
    first = F.col("_chunk") * F.lit(chunk) + F.lit(1)
    last = F.least(F.col("_m"), (F.col("_chunk") + F.lit(1)) * F.lit(chunk))
    big = spread.select(*cols, F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias(name))
    return small.unionByName(big)


def with_uniform(df: DataFrame, seed: int, key: Sequence[str | Column], name: str = "_u") -> DataFrame:
    return df.withColumn(name, keyed_uniform(seed, *key))


def sample_fraction(df: DataFrame, fraction: float, seed: int, key: Sequence[str] | None = None) -> DataFrame:
    """Bernoulli sample without replacement; keyed when a key is given, else Spark's sampler."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(keyed_uniform(seed, *key) < F.lit(fraction))


def sample_by_class(
    df: DataFrame, label: str, fractions: Mapping, seed: int, key: Sequence[str | Column]
) -> DataFrame:
    """Bernoulli sample with a fraction per class; unlisted classes keep nothing."""
    frac = None
    for cls, f in fractions.items():
        cond = F.col(label) == F.lit(cls)
        frac = F.when(cond, F.lit(float(f))) if frac is None else frac.when(cond, F.lit(float(f)))
    frac = F.lit(0.0) if frac is None else frac.otherwise(F.lit(0.0))
    return df.where(keyed_uniform(seed, *key) < frac)


def _bucketed(df: DataFrame, seed: int, key: Sequence[str | Column], buckets: int) -> DataFrame:
    d = df.withColumn("_u", keyed_uniform(seed, *key)).withColumn("_key", key_text(*key))
    return d.withColumn("_b", F.least(F.floor(F.col("_u") * F.lit(buckets)).cast("int"), F.lit(buckets - 1)))


def _join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL is a group of its own."""
    renamed = groups.select(*[F.col(c).alias(f"_g_{c}" if c in keys else c) for c in groups.columns])
    same = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys]
    return rows.join(renamed, same, how).drop(*[f"_g_{k}" for k in keys])


def _bucket_offsets(d: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per (group, bucket): rows before the bucket (``_off``), rows in it (``_bc``) and the group size."""
    totals = d.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_bc"))
    per_group = Window.partitionBy(*groups)
    return totals.select(
        *groups,
        "_b",
        "_bc",
        (F.sum("_bc").over(per_group.orderBy("_b")) - F.col("_bc")).alias("_off"),
        F.sum("_bc").over(per_group).alias("_group_n"),
    )


def uniform_rank(
    df: DataFrame,
    seed: int,
    key: Sequence[str | Column],
    groups: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``_u``, ``_rank`` (0-based order of u within the group) and ``_group_n`` for every row."""
    d = _bucketed(df, seed, key, buckets)
    offsets = _bucket_offsets(d, groups).drop("_bc")
    inner = Window.partitionBy(*groups, "_b").orderBy("_u", "_key")
    d = d.withColumn("_r", F.row_number().over(inner) - F.lit(1))
    # the rows are already partitioned by (group, bucket) for the window, so joining the
    # offsets (at most groups x buckets rows) on the same keys needs no second shuffle of the rows
    d = _join_groups(d, offsets, [*groups, "_b"])
    return d.withColumn("_rank", F.col("_off") + F.col("_r")).drop("_b", "_r", "_off", "_key")


def _cut(
    df: DataFrame,
    seed: int,
    key: Sequence[str | Column],
    groups: Sequence[str],
    quota,
    buckets: int,
) -> DataFrame:
    """Add ``_in``: whether the row is among the first ``quota`` rows of its group in order of u.

    ``quota`` is a Column over ``_group_n``. From the bucket totals only one row
    per group is kept: the first bucket whose running total reaches the quota.
    Rows in earlier buckets are in, rows in later buckets are out, and only the
    rows of that one bucket are sorted. The broadcast holds one row per group.
    """
    d = _bucketed(df, seed, key, buckets)
    offsets = _bucket_offsets(d, groups).withColumn("_q", quota)
    reach = offsets.where(F.col("_off") + F.col("_bc") >= F.col("_q"))
    cut = reach.groupBy(*groups).agg(
        F.min("_b").alias("_bcut"), F.min_by("_off", F.col("_b")).alias("_ocut"), F.first("_q").alias("_q")
    )
    if not groups:
        # a single group: join the one cut row on a constant key
        d, cut = d.withColumn("_all", F.lit(0)), cut.withColumn("_all", F.lit(0))
    d = _join_groups(d, F.broadcast(cut), list(groups) or ["_all"], "left")
    before = F.col("_bcut").isNull() | (F.col("_b") < F.col("_bcut"))
    decided = d.where(F.col("_bcut").isNull() | (F.col("_b") != F.col("_bcut"))).withColumn("_in", before)
    inner = Window.partitionBy(*groups, "_b").orderBy("_u", "_key")
    straddling = d.where(F.col("_b") == F.col("_bcut")).withColumn(
        "_in", (F.col("_ocut") + F.row_number().over(inner) - F.lit(1)) < F.col("_q")
    )
    drop = ["_u", "_key", "_b", "_bcut", "_ocut", "_q", "_all"]
    return decided.drop(*drop).unionByName(straddling.drop(*drop))


def take_n(df: DataFrame, n: int, seed: int, key: Sequence[str | Column], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exactly min(n, N) rows, a uniform choice fixed by the seed."""
    return _cut(df, seed, key, (), F.lit(n), buckets).where("_in").drop("_in")


def split_exact(
    df: DataFrame,
    test_size: float,
    seed: int,
    key: Sequence[str | Column],
    groups: Sequence[str] = (),
    name: str = "split",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Label rows 'test' or 'train': exactly ceil(c * test_size) test rows per group of c rows."""
    quota = F.ceil(F.col("_group_n").cast("double") * F.lit(float(test_size)))
    out = _cut(df, seed, key, groups, quota, buckets)
    return out.withColumn(name, F.when(F.col("_in"), F.lit("test")).otherwise(F.lit("train"))).drop("_in")


def split_fraction(df: DataFrame, test_size: float, seed: int, key: Sequence[str | Column], name: str = "split") -> DataFrame:
    """Label rows by an independent keyed coin: about ``test_size`` of rows are 'test'."""
    return df.withColumn(name, F.when(keyed_uniform(seed, *key) < F.lit(test_size), "test").otherwise("train"))


def assign_folds(
    df: DataFrame, k: int, seed: int, key: Sequence[str | Column], groups: Sequence[str] = (), name: str = "fold"
) -> DataFrame:
    """Deal rows into folds 0..k-1 in order of u within each group: fold sizes differ by at most one per group."""
    r = uniform_rank(df, seed, key, groups)
    return r.withColumn(name, (F.col("_rank") % F.lit(k)).cast("int")).drop("_u", "_rank", "_group_n")


def except_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` equal to no row of ``other`` (NULLs compare equal).

    Both sides are reduced to distinct rows first (partial aggregates), so many
    copies of one row never meet in a single task of the anti join.
    """
    return df.distinct().subtract(other.distinct())
