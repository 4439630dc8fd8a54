"""Tables that are replaced together: a release is seen whole or not at all.

The tables of a release are written to new folders first. Then one small file is committed that lists
every table of the release, and readers follow the newest list. A job that stops before that leaves
all tables as they were, and readers of the previous release are not disturbed. One job publishes to a
folder at a time; folders of old releases stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.sources.files import glob_exists

_LIST = "release long, name string, path string, n_rows long"


def current(spark: SparkSession, root: str) -> dict[str, dict]:
    """The newest release in ``root`` as one entry per table (release, path, n_rows); empty before the first."""
    if not glob_exists(spark, root, "releases/*.parquet"):
        return {}
    lists = spark.read.schema(_LIST).parquet(f"{root}/releases")
    newest = lists.agg(F.max("release")).first()[0]
    return {r["name"]: r.asDict() for r in lists.where(F.col("release") == newest).collect()}


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest release. The frame keeps to that release if another one follows."""
    tables = current(spark, root)
    if name not in tables:
        raise KeyError(f"no table {name!r} in {root}; it has {sorted(tables)}")
    return spark.read.parquet(tables[name]["path"])


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], drop: Sequence[str] = ()) -> dict[str, int]:
    """Replace or add ``tables`` and drop others in one step; returns the rows of each written table."""
    before = current(spark, root)
    number = max((t["release"] for t in before.values()), default=0) + 1
    rows = {name: t for name, t in before.items() if name not in drop}
    for name, df in tables.items():
        path = f"{root}/tables/{name}/{number}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        rows[name] = {"path": path, "n_rows": spark.read.parquet(path).count()}
    listed = [(number, name, t["path"], t["n_rows"]) for name, t in rows.items()]
    spark.createDataFrame(listed, _LIST).coalesce(1).write.mode("append").parquet(f"{root}/releases")
    return {name: rows[name]["n_rows"] for name in tables}


def run_step(
    spark: SparkSession,
    root: str,
    inputs: Sequence[str],
    step: Callable[[dict[str, DataFrame]], Mapping[str, DataFrame]],
    drop: Sequence[str] = (),
) -> dict[str, int]:
    """Read named tables, transform them and publish what ``step`` returns, dropping ``drop`` with it.

    A step may replace its own inputs. If it fails, nothing changes.
    """
    return publish(spark, root, step({name: read(spark, root, name) for name in inputs}), drop)
