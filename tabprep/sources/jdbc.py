"""Relational databases over JDBC: partitioned reads, table replacement and appends.

Connection details always come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ByteType, DoubleType, FloatType, IntegerType, LongType, ShortType


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table (optionally in parallel ranges of an integer column) or a query result.

    Rows outside [lower, upper] and rows with NULL in the split column are still
    read, by the first and last ranges, exactly once.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if column is not None:
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()


def replace_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Drop and recreate ``table`` from the frame's schema, then fill it."""
    df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table).options(
        **(properties or {})
    ).save()


def column_types(df: DataFrame) -> str:
    """DDL column types for a created table: INTEGER for integers, REAL for floating columns."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ByteType, ShortType, IntegerType, LongType)):
            parts.append(f"{f.name} INTEGER")
        elif isinstance(f.dataType, (FloatType, DoubleType)):
            parts.append(f"{f.name} REAL")
    return ", ".join(parts)


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Create ``table`` when absent (integer and real column types), then append every row."""
    w = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    types = column_types(df)
    if types:
        w = w.option("createTableColumnTypes", types)
    w.options(**(properties or {})).save()
