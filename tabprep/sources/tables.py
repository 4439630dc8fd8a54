"""Named Parquet tables under a root folder, and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or hand tables between steps write below it, so that
    every executor (and a restarted driver) can read what was written. The
    setting must name shared storage; it is never guessed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for working data")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path below the shared root for one run of one job."""
    return f"{shared_root(spark)}/tabprep/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it with a short plan.

    Used before iterative or fan-out work so that a lost executor recomputes from
    the checkpoint rather than from the raw scan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small lookup given as rows (for example a rate table) as a DataFrame."""
    return spark.createDataFrame(rows, schema)
