"""Bounded samples for training, the same on every run and on any partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, column: str, size: int) -> DataFrame:
    """At most ``size`` rows, those with the smallest hashes of ``column``.

    Hashes alone are ordered first, so that only the chosen rows leave their tasks.
    """
    key = F.xxhash64(column)
    last = rows.select(key.alias("key")).orderBy("key").limit(size).agg(F.max("key")).first()[0]
    chosen = rows.where(key <= F.lit(last)) if last is not None else rows.limit(0)
    return chosen.orderBy(key, column).limit(size)
