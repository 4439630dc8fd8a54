"""Relational operators: projections, filters, keyed upsert, keyed lookups, unions.

A keyed table keeps one row per key: a later put replaces the whole row. The
winner per key is found with ``max_by`` over a struct of the row, a partial
aggregate, so a customer holding a large share of the puts is combined
map-side rather than sorted in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabprep.sources.tables import cut_lineage


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric (``kind='numeric'``) or text (``'categorical'``) columns, minus ``exclude``."""
    t = NumericType if kind == "numeric" else StringType
    return [f.name for f in df.schema.fields if isinstance(f.dataType, t) and f.name not in exclude]


def filter_equals(df: DataFrame, col: str | Column, value) -> DataFrame:
    c = F.col(col) if isinstance(col, str) else col
    return df.where(c == F.lit(value))


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Inclusive range; either bound may be open. NULL never matches."""
    c = F.col(col)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return df.where(cond)


def head(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """First n rows in a stated order (a top-k: partial top-n per partition, then a merge)."""
    return df.orderBy(*order_by).limit(n)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append by column name, keeping duplicates; absent columns become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def upsert_by_key(puts: DataFrame, keys: Sequence[str], order_by: str | Sequence[str]) -> DataFrame:
    """One row per key: the put with the greatest ``order_by``; exact repeats count once."""
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    others = [c for c in puts.columns if c not in keys]
    best = puts.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order])).alias("_w")
    )
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others]).select(*puts.columns)


def key_lookup(df: DataFrame, key: str, value, sort_key: str) -> DataFrame:
    """All rows of one key, ascending by the sort key; prunes a layout partitioned by ``key``."""
    return df.where(F.col(key) == F.lit(value)).orderBy(sort_key)


def key_range_lookup(df: DataFrame, key: str, value, sort_key: str, lo, hi, tie_break: Sequence[str] = ()) -> DataFrame:
    """Rows of one key with ``lo <= sort_key <= hi``, ascending by the sort key."""
    c = F.col(sort_key)
    return df.where((F.col(key) == F.lit(value)) & (c >= F.lit(lo)) & (c <= F.lit(hi))).orderBy(sort_key, *tie_break)


def write_clustered(df: DataFrame, path: str, key: str, sort_key: str, partition_by_key: bool = True) -> None:
    """Lay out one full copy of the table for an access path.

    With ``partition_by_key`` (a low-cardinality key) each key value gets its own
    folder, so equality lookups prune whole folders. Otherwise rows are range
    partitioned by key, so each file holds a key range whose Parquet min/max
    statistics let lookups skip the rest. Files are sorted by the sort key.
    The write goes through Spark's commit protocol: a stopped job leaves no
    partial table, and a rerun overwrites it whole.
    """
    if partition_by_key:
        # range partitioning on (key, sort_key) splits a hot key over several tasks
        (
            df.repartitionByRange(key, sort_key)
            .sortWithinPartitions(key, sort_key)
            .write.mode("overwrite")
            .partitionBy(key)
            .parquet(path)
        )
    else:
        df.repartitionByRange(key, sort_key).sortWithinPartitions(key, sort_key).write.mode("overwrite").parquet(path)


def add_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Give each row a unique id so that repeated rows survive a set difference.

    ``monotonically_increasing_id`` depends on the partitioning, so the ids are
    fixed by writing the result to the shared checkpoint folder; prefer a
    natural key where the data has one.
    """
    return cut_lineage(df.withColumn(name, F.monotonically_increasing_id()))


def sorted_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Sort rows into ranges by ``keys`` and then ``order``; ``_part`` numbers the ranges in that order.

    A group that holds a large share of the rows is split over several ranges, so that no task has to
    sort all of it. At most two groups per range are split.
    """
    return cut_lineage(df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()))


def with_split_groups(ranges: DataFrame, keys: Sequence[str], summary: DataFrame) -> DataFrame:
    """Add what ``summary`` says of a range's part of a group, for groups that ``sorted_ranges`` split.

    ``summary`` has one row per group and range. Only rows of split groups are broadcast, at most
    two per range; the columns stay NULL for all other groups. NULL keys are equal.
    """
    parts = Window.partitionBy(*keys)
    split = summary.withColumn("_parts", F.count(F.lit(1)).over(parts)).where("_parts > 1")
    group = F.struct(*keys, "_part")
    extra = [c for c in summary.columns if c not in (*keys, "_part")]
    return ranges.withColumn("_group", group).join(F.broadcast(split.select(group.alias("_group"), *extra)), "_group", "left").drop("_group")
