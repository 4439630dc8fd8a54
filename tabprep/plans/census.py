"""Census person records: casts, trimming, audits, filters, group means and the enrich job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, LongType, StringType, StructField, StructType

from tabprep.functions.text import WHITESPACE_CLASS, strip_spaces, strip_whitespace
from tabprep.operators import clean, enrich, features, profile
from tabprep.sources import files
from tabprep.sources.tables import cut_lineage, load_table

# Declared schema of census person records, in stored column order.
ADULTS_SCHEMA = StructType(
    [
        StructField("person_id", LongType()),
        StructField("age", IntegerType()),
        StructField("workclass", StringType()),
        StructField("fnlwgt", FloatType()),
        StructField("education", StringType()),
        StructField("education_num", FloatType()),
        StructField("marital_status", StringType()),
        StructField("occupation", StringType()),
        StructField("relationship", StringType()),
        StructField("race", StringType()),
        StructField("sex", StringType()),
        StructField("capital_gain", FloatType()),
        StructField("capital_loss", FloatType()),
        StructField("hours_per_week", FloatType()),
        StructField("native_country", StringType()),
        StructField("income", StringType()),
    ]
)
FLOAT_COLUMNS = [f.name for f in ADULTS_SCHEMA.fields if isinstance(f.dataType, FloatType)]
STRING_COLUMNS = [f.name for f in ADULTS_SCHEMA.fields if isinstance(f.dataType, StringType)]
PRODUCT_INPUTS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
ALL_COLUMNS = [f.name for f in ADULTS_SCHEMA.fields]


def adults(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "adults")


CAST_FLOAT_COLUMNS_SQL = "SELECT person_id, " + ", ".join(
    f"CASE WHEN isnan({c}) OR {c} IS NULL OR trunc({c}) > 2147483647 OR trunc({c}) < -2147483648 THEN NULL "
    f"ELSE CAST(trunc({c}) AS INTEGER) END AS {c}"
    for c in FLOAT_COLUMNS
) + " FROM adults"


def cast_float_columns_query(spark: SparkSession, root: str) -> DataFrame:
    d = adults(spark, root).select("person_id", *FLOAT_COLUMNS)
    return clean.cast_float_to_int(d)


TRIM_STRING_COLUMNS_SQL = "SELECT person_id, " + ", ".join(
    f"regexp_replace({c}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS {c}" for c in STRING_COLUMNS
) + " FROM adults"


def trim_string_columns_query(spark: SparkSession, root: str) -> DataFrame:
    d = adults(spark, root).select("person_id", *STRING_COLUMNS)
    return clean.trim_strings(d)


DROP_MISSING_ROWS_SQL = "SELECT * FROM adults WHERE " + " AND ".join(
    [f"{c} IS NOT NULL" for c in ALL_COLUMNS] + [f"NOT isnan({c})" for c in FLOAT_COLUMNS]
)


def drop_missing_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return clean.drop_missing(adults(spark, root))


CENSUS_GROUP_MEAN_SQL = """
SELECT trim(marital_status, ' ') AS marital_status, count(*) AS n,
       avg(CASE WHEN NOT isnan(capital_gain) THEN CAST(capital_gain AS DOUBLE) END) AS average_capital_gain
FROM adults GROUP BY 1
"""


def census_group_mean_query(spark: SparkSession, root: str) -> DataFrame:
    return profile.group_mean(adults(spark, root), "marital_status", "capital_gain", key=strip_spaces)


CENSUS_MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in FLOAT_COLUMNS else "")
    + ") AS n_missing FROM adults"
    for c in ALL_COLUMNS
)


def census_missing_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return profile.missing_counts(adults(spark, root))


CENSUS_AGE_RANGE_FILTER_SQL = "SELECT * FROM adults WHERE age BETWEEN 30 AND 50"


def census_age_range_filter_query(spark: SparkSession, root: str) -> DataFrame:
    from tabprep.operators import relational

    return relational.filter_range(adults(spark, root), "age", 30, 50)


CENSUS_DIVORCED_FILTER_SQL = "SELECT * FROM adults WHERE trim(marital_status, ' ') = 'Divorced'"


def census_divorced_filter_query(spark: SparkSession, root: str) -> DataFrame:
    from tabprep.operators import relational

    return relational.filter_equals(adults(spark, root), strip_spaces(F.col("marital_status")), "Divorced")


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless census CSV under the declared schema (no inference pass)."""
    return files.scan_csv_typed(spark, path, ADULTS_SCHEMA, header=False)


def audit_and_enrich(raw: DataFrame, lookup: DataFrame, report_dir: str) -> DataFrame:
    """Audit, clean, add pairwise products and outer-join the marital-status lookup.

    Writes three reports below ``report_dir``: NULL-or-NaN counts per column
    (before dropping), the mean capital gain per marital status, and the joined
    result as CSV. Returns the joined result.
    """
    profile.missing_counts(raw).coalesce(1).write.mode("overwrite").parquet(f"{report_dir}/missing_counts")
    df = clean.drop_missing(raw)
    df = clean.cast_float_to_int(df)
    df = clean.trim_strings(df, unicode=False)
    df = features.pairwise_products(df, PRODUCT_INPUTS, squares=True, name="{a}_x_{b}", out_type="bigint")
    # the cleaned rows feed three outputs; materialize them once instead of re-parsing the CSV
    df = cut_lineage(df)
    profile.group_mean(df, "marital_status", "capital_gain").write.mode("overwrite").parquet(f"{report_dir}/group_mean")
    joined = enrich.enrich_outer(df, lookup, "marital_status", "marital_status_statistics")
    files.write_csv(joined, f"{report_dir}/enriched_csv", header=True, mode="overwrite")
    return joined


def _stripped_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


CENSUS_MARITAL_COMPARISON_SQL = f"""
WITH p AS (SELECT {_stripped_sql('marital_status')} AS status, {_stripped_sql('sex')} AS sex FROM adults WHERE marital_status IS NOT NULL),
c AS (SELECT status, count(*) FILTER (WHERE sex = 'Male') AS men, count(*) FILTER (WHERE sex = 'Female') AS women
      FROM p WHERE sex IN ('Male', 'Female') GROUP BY status),
j AS (SELECT coalesce(status, marital_status_statistics) AS marital_status, coalesce(men, 0) AS n_male, coalesce(women, 0) AS n_female,
             male AS official_male, female AS official_female FROM c FULL JOIN marital_stats ON status = marital_status_statistics),
s AS (SELECT *, n_male / nullif(sum(n_male) OVER (), 0) AS sample_male, n_female / nullif(sum(n_female) OVER (), 0) AS sample_female FROM j)
SELECT marital_status, n_male, n_female, sample_male, sample_female, official_male, official_female,
       sample_male - official_male AS male_gap, sample_female - official_female AS female_gap FROM s
"""


def marital_comparison(people: DataFrame, official: DataFrame) -> DataFrame:
    """Shares of men and women per marital status in the sample, beside the official shares.

    People are counted per status before anything is joined, so a frequent status moves as one row.
    """
    sexes = {"male": "Male", "female": "Female"}
    sex = strip_whitespace(F.col("sex"))
    counted = people.where(F.col("marital_status").isNotNull() & sex.isin(*sexes.values()))
    counts = cut_lineage(
        counted.groupBy(strip_whitespace(F.col("marital_status")).alias("marital_status")).agg(
            *[F.count_if(sex == value).alias(f"n_{name}") for name, value in sexes.items()]
        )
    )
    totals = counts.agg(*[F.sum(f"n_{name}").alias(name) for name in sexes]).first()
    shares = official.select(F.col("marital_status_statistics").alias("marital_status"), *[F.col(name).alias(f"official_{name}") for name in sexes])
    table = counts.join(shares, "marital_status", "full").fillna(0, [f"n_{name}" for name in sexes])
    for name in sexes:
        share = F.col(f"n_{name}") / F.lit(totals[name] or None).cast("double")
        table = table.withColumn(f"sample_{name}", share).withColumn(f"{name}_gap", share - F.col(f"official_{name}"))
    return table.select("marital_status", *[kind.format(name) for kind in ("n_{}", "sample_{}", "official_{}", "{}_gap") for name in sexes])


def census_marital_comparison_query(spark: SparkSession, root: str) -> DataFrame:
    """How the census sample departs from the official marital statistics."""
    return marital_comparison(adults(spark, root), load_table(spark, root, "marital_stats"))
