"""Shapes of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.operators import profile
from tabprep.sources.tables import load_table

INPUT_TABLES = [
    "heart_records", "rate_pages", "rate_bands", "adults", "marital_stats", "car_listings", "shop_orders",
    "flights", "passengers", "wine_samples", "text_lines",
]


def table_shape_query(spark: SparkSession, root: str, tables=INPUT_TABLES) -> DataFrame:
    """Row and column counts of each listed table (row counts come from Parquet footers)."""
    out = None
    for name in tables:
        one = profile.table_shape(load_table(spark, root, name), name)
        out = one if out is None else out.unionByName(one)
    return out


TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {t})) AS n_columns"
    for t in INPUT_TABLES
)
