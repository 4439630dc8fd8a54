"""Relational tables in Spark's catalog, stored as Parquet in a caller-given shared folder.

These stand in for the row-store tables that hand data between steps: a
replace drops and recreates the table, an append creates it when absent
(integer columns keep integer types, floating columns become DOUBLE) and adds
rows. Writes go through Spark's file commit protocol, so a run that stops
before its commit leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)


def replace_table(df: DataFrame, name: str, path: str) -> None:
    """Drop and recreate ``name`` from the frame's schema, stored at ``path``."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)


def _ddl_type(dt) -> str:
    if isinstance(dt, (ByteType, ShortType, IntegerType)):
        return "INT"
    if isinstance(dt, LongType):
        return "BIGINT"
    if isinstance(dt, (FloatType, DoubleType)):
        return "DOUBLE"
    return dt.simpleString().upper()


def append_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create ``name`` at ``path`` if absent (integer and real column types), then append every row.

    Returns the whole table read back after the load.
    """
    spark = df.sparkSession
    cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{path}'")
    target = spark.table(name)
    aligned = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.schema.fields])
    aligned.write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def store_by_key(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Replace ``name`` by the frame, stored in ``buckets`` parts by the hash of ``key`` and sorted by it.

    Tables stored by the same key in the same number of parts are joined on it without moving a row.
    """
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
    placed = df.repartition(buckets, key)
    placed.write.mode("overwrite").option("path", path).format("parquet").bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return df.sparkSession.table(name)


def run_table_step(
    spark,
    inputs: list[str],
    step,
    outputs: dict[str, str],
    drop: list[str] | None = None,
) -> dict[str, int]:
    """One step of a table pipeline: read named tables, transform, replace outputs, drop inputs.

    ``step`` maps a dict of input DataFrames to a dict of output DataFrames;
    ``outputs`` names each output's storage path. Outputs are written first
    (each replacing its table), listed tables are dropped only afterwards, and
    the row count of every written table is returned as the step's metrics.
    """
    frames = {name: spark.table(name) for name in inputs}
    produced = step(frames)
    metrics = {}
    for name, df in produced.items():
        replace_table(df, name, outputs[name])
        metrics[name] = spark.table(name).count()
    for name in drop or []:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return metrics
