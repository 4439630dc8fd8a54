"""Used-car listings: multi-format ingest, price rounding, keep-first deduplication, staging and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tabprep.functions.text import WHITESPACE_CLASS
from tabprep.operators import clean, relational
from tabprep.sources import catalog, files
from tabprep.sources.tables import load_table

# Declared schema of a listing file: '800' stays text.
LISTING_SCHEMA = StructType(
    [
        StructField("car_model", StringType()),
        StructField("year_of_manufacture", IntegerType()),
        StructField("price", DoubleType()),
        StructField("fuel", StringType()),
    ]
)
FORMAT_RANK_SQL = "CASE file_format WHEN 'csv' THEN 0 WHEN 'json' THEN 1 ELSE 2 END"


def car_listings(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "car_listings")


def format_rank(col: str = "file_format"):
    return F.when(F.col(col) == "csv", 0).when(F.col(col) == "json", 1).otherwise(2)


DEDUP_CAR_MODELS_SQL = f"""
SELECT file_name, file_format, row_in_file, car_model, year_of_manufacture, price, fuel FROM (
  SELECT *, row_number() OVER (PARTITION BY car_model ORDER BY {FORMAT_RANK_SQL}, file_name, row_in_file) AS rn
  FROM car_listings) WHERE rn = 1
"""


def dedup_car_models_query(spark: SparkSession, root: str) -> DataFrame:
    """First listing of each model by format, file and line."""
    c = car_listings(spark, root)
    return clean.dedup_keep_first(c, ["car_model"], [format_rank(), F.col("file_name"), F.col("row_in_file")])


ROUND_CAR_PRICES_SQL = "SELECT file_name, row_in_file, round_even(price * 100, 0) / 100 AS price FROM car_listings"


def round_car_prices_query(spark: SparkSession, root: str) -> DataFrame:
    c = car_listings(spark, root).select("file_name", "row_in_file", "price")
    return clean.round_columns(c, ["price"], 2)


def ingest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV, JSON and XML listing file of ``folder`` with its file name and format rank."""
    return files.ingest_folder(spark, folder, LISTING_SCHEMA, row_tag="row").select(
        *[f.name for f in LISTING_SCHEMA.fields], "file_name", F.col("format_rank").cast("int").alias("format_rank")
    )


def multi_format_etl(spark: SparkSession, folder: str, staging: str, table_name: str, table_path: str) -> DataFrame:
    """Ingest, round prices, keep the first listing per model, stage as Parquet and load a table.

    Rows are ordered by format (csv, json, xml), file name and position in the
    file, where the position is taken at the scan. The staged Parquet is read
    back and replaces the catalog table ``table_name`` stored at ``table_path``.
    """
    listed = files.ingest_folder(spark, folder, LISTING_SCHEMA, row_tag="row", with_position=True)
    rounded = clean.round_columns(listed, ["price"], 2)
    order = [F.col("format_rank"), F.col("file_name"), F.col("_block"), F.col("_row"), F.col("_part")]
    first = clean.dedup_keep_first(rounded, ["car_model"], order).select(*[f.name for f in LISTING_SCHEMA.fields])
    files.write_parquet(first, staging, mode="overwrite")
    staged = files.scan_parquet(spark, staging)
    catalog.replace_table(staged, table_name, table_path)
    return spark.table(table_name)


CAR_PRICE_GUIDE_SQL = f"""
WITH l AS (SELECT DISTINCT file_name, car_model, year_of_manufacture, price, fuel FROM car_listings)
SELECT trim(regexp_replace(lower(car_model), '{WHITESPACE_CLASS}+', ' ', 'g'), ' ') AS model, year_of_manufacture,
       count(*) AS n_listings, count(price) AS n_priced, min(price) AS min_price, median(price) AS median_price, max(price) AS max_price
FROM l GROUP BY 1, 2
"""


def price_guide(listings: DataFrame) -> DataFrame:
    """Number of listings and lowest, median and highest price per model and year of manufacture.

    A listing repeated within its file counts once. Models differ neither by case nor by white space.
    Prices are counted first and then ranked in sorted ranges, so that a model with a large share of
    all listings is spread over tasks and still gets its exact median.
    """
    group = ["model", "year_of_manufacture"]
    model = F.btrim(F.regexp_replace(F.lower("car_model"), f"{WHITESPACE_CLASS}+", " "), F.lit(" "))
    once = listings.select("file_name", "car_model", "year_of_manufacture", "price", "fuel").distinct()
    counts = once.groupBy(model.alias("model"), "year_of_manufacture", "price").agg(F.count(F.lit(1)).alias("n"), F.count("price").alias("priced"))
    ranges = relational.sorted_ranges(counts, group, ["price"])
    parts = Window.partitionBy(*group)
    summary = ranges.groupBy(*group, "_part").agg(F.sum("priced").alias("_size"))
    summary = summary.select(
        *group, "_part", (F.sum("_size").over(parts.orderBy("_part")) - F.col("_size")).alias("_earlier"), F.sum("_size").over(parts).alias("_all")
    )
    here = Window.partitionBy(*group, "_part")
    ranked = relational.with_split_groups(ranges, group, summary).withColumns({
        "end": F.sum("priced").over(here.orderBy("price").rowsBetween(Window.unboundedPreceding, 0)) + F.coalesce("_earlier", F.lit(0)),
        "all": F.coalesce("_all", F.sum("priced").over(here)),
    })

    def at(place):
        """The price at a place, counted from 0, in the order of all prices."""
        return F.max(F.when((F.col("end") > place) & (F.col("end") - F.col("priced") <= place), F.col("price")))

    return ranked.groupBy(*group).agg(
        F.sum("n").alias("n_listings"),
        F.sum("priced").alias("n_priced"),
        F.min("price").alias("min_price"),
        ((at(F.floor((F.col("all") - 1) / 2)) + at(F.floor(F.col("all") / 2))) / 2).alias("median_price"),
        F.max("price").alias("max_price"),
    )


def car_price_guide_query(spark: SparkSession, root: str) -> DataFrame:
    """What each model costs by year of manufacture, over the listings of all files."""
    return price_guide(car_listings(spark, root))
