"""Heart-disease screening records: coercion, range rules, imputation, band rates, cleaning recipes.

Each ``*_query(spark, root)`` function reads the named tables under ``root``
and returns the result DataFrame; the SQL constants beside them state the same
results for DuckDB over the same tables, used by the test suite.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.numeric import safe_ratio, truncate_to_int
from tabprep.functions.text import DECIMAL_PATTERN, WHITESPACE_CLASS, parse_decimal
from tabprep.operators import clean, enrich, markup, profile, stats
from tabprep.sources.tables import load_table

MEASURES = ["trestbps", "chol", "thaldur", "thalach"]
CODES = ["cp", "painloc", "painexer", "exang", "slope", "smoke"]
FLAGS = ["fbs", "prop", "nitr", "pro", "diuretic"]
MODE_COLUMNS = ["cp", "painloc", "painexer", "fbs", "prop", "nitr", "pro", "diuretic", "exang", "slope", "smoke"]
HEART_COLUMNS = [
    "record_id", "site", "age", "sex", "cp", "painloc", "painexer", "trestbps", "chol", "fbs", "prop", "nitr",
    "pro", "diuretic", "thaldur", "thalach", "exang", "slope", "oldpeak", "smoke", "target",
]

# ---- SQL building blocks (DuckDB) -------------------------------------------

_TRIM = f"regexp_replace(age, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"
AGE_SQL = f"CASE WHEN regexp_matches({_TRIM}, '{DECIMAL_PATTERN}') THEN CAST({_TRIM} AS DOUBLE) END"


def _mode_sql(col: str, table: str = "heart_records", where: str = "") -> str:
    cond = f"{col} IS NOT NULL" + (f" AND {where}" if where else "")
    return (
        f"(SELECT v FROM (SELECT {col} AS v, count(*) AS c FROM {table} WHERE {cond} GROUP BY {col}) "
        f"ORDER BY c DESC, v ASC LIMIT 1)"
    )


def heart_records(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "heart_records")


def age_number(col: str = "age"):
    return parse_decimal(F.col(col))


# ---- coercion and single-rule operators -------------------------------------

COERCE_NUMERIC_AGE_SQL = f"SELECT record_id, age AS age_raw, {AGE_SQL} AS age FROM heart_records"


def coerce_numeric_age_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw text age next to its number; unparseable text is NULL."""
    h = heart_records(spark, root)
    return h.select("record_id", F.col("age").alias("age_raw"), age_number().alias("age"))


REPLACE_INVALID_AGE_SQL = f"""
WITH p AS (SELECT record_id, {AGE_SQL} AS age FROM heart_records),
m AS (SELECT quantile_cont(age, 0.5) AS m FROM p WHERE age > 0)
SELECT record_id, CASE WHEN age < 0 THEN m ELSE age END AS age FROM p, m
"""


def replace_invalid_age_query(spark: SparkSession, root: str) -> DataFrame:
    """Negative ages become the interpolated median of the positive ones."""
    h = heart_records(spark, root).select("record_id", age_number().alias("age"))
    return clean.replace_invalid(h, "age", invalid=lambda c: c < 0, valid=lambda c: c > 0)


IMPUTE_MEDIAN_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in MEASURES)
    + " FROM heart_records) SELECT record_id, "
    + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in MEASURES)
    + " FROM heart_records, m"
)


def impute_median_query(spark: SparkSession, root: str) -> DataFrame:
    h = heart_records(spark, root).select("record_id", *MEASURES)
    return clean.impute_median(h, MEASURES)


MEAN_COLUMNS = ["painexer", "thaldur", "thalach"]
IMPUTE_MEAN_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}" for c in MEAN_COLUMNS)
    + " FROM heart_records) SELECT record_id, "
    + ", ".join(f"CAST(coalesce({c}, m_{c}) AS DOUBLE) AS {c}" for c in MEAN_COLUMNS)
    + " FROM heart_records, m"
)


def impute_mean_query(spark: SparkSession, root: str) -> DataFrame:
    h = heart_records(spark, root).select("record_id", *MEAN_COLUMNS)
    return clean.impute_mean(h, MEAN_COLUMNS)


IMPUTE_MODE_SQL = "SELECT record_id, " + ", ".join(f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in CODES) + " FROM heart_records"


def impute_mode_query(spark: SparkSession, root: str) -> DataFrame:
    h = heart_records(spark, root).select("record_id", *CODES)
    return clean.impute_mode(h, CODES)


NULL_OUT_OF_RANGE_SQL = """
SELECT record_id,
       CASE WHEN trestbps >= 100 THEN trestbps END AS trestbps,
       CASE WHEN oldpeak >= 0 AND oldpeak <= 4 THEN oldpeak END AS oldpeak
FROM heart_records
"""


def null_out_of_range_query(spark: SparkSession, root: str) -> DataFrame:
    h = heart_records(spark, root).select("record_id", "trestbps", "oldpeak")
    return clean.null_out_of_range(h, {"trestbps": (100, None), "oldpeak": (0, 4)})


CLIP_RANGES_SQL = """
SELECT record_id,
       CASE WHEN trestbps < 100 THEN 100.0 ELSE trestbps END AS trestbps,
       CASE WHEN oldpeak < 0 THEN 0.0 WHEN oldpeak > 4 THEN 4.0 ELSE oldpeak END AS oldpeak
FROM heart_records
"""


def clip_ranges_query(spark: SparkSession, root: str) -> DataFrame:
    h = heart_records(spark, root).select("record_id", "trestbps", "oldpeak")
    return clean.clip(h, {"trestbps": (100.0, None), "oldpeak": (0.0, 4.0)})


REPAIR_FLAGS_SQL = (
    "SELECT record_id, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL OR {c} > 1 THEN coalesce({_mode_sql(c, where=f'{c} <= 1')}, {c}) ELSE {c} END AS {c}"
        for c in FLAGS
    )
    + " FROM heart_records"
)


def repair_flags_query(spark: SparkSession, root: str) -> DataFrame:
    h = heart_records(spark, root).select("record_id", *FLAGS)
    return clean.repair_flags(h, FLAGS, strategy="mode")


COLUMN_MODES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_mode_sql(c)} AS mode, "
    f"coalesce((SELECT max(c) FROM (SELECT count(*) AS c FROM heart_records WHERE {c} IS NOT NULL GROUP BY {c})), 0) AS n"
    for c in MODE_COLUMNS
)


def column_modes_query(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent value and its count per code and flag column."""
    h = heart_records(spark, root)
    found = stats.modes_table(h, MODE_COLUMNS)
    names = spark.createDataFrame([(c,) for c in MODE_COLUMNS], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.col("mode").cast("double").alias("mode"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


HEART_DERIVED_FEATURES_SQL = f"""
SELECT record_id, ({AGE_SQL}) * trestbps AS age_x_trestbps,
       CASE WHEN thalach <> 0 THEN chol / thalach END AS chol_per_thalach
FROM heart_records
"""


def derived_features(df: DataFrame, age_col: str = "age") -> DataFrame:
    """Add age * resting pressure and cholesterol / peak rate (NULL for a zero or missing rate)."""
    return df.select(
        "*",
        (F.col(age_col).cast("double") * F.col("trestbps")).alias("age_x_trestbps"),
        safe_ratio(F.col("chol"), F.col("thalach")).alias("chol_per_thalach"),
    )


def heart_derived_features_query(spark: SparkSession, root: str) -> DataFrame:
    h = heart_records(spark, root).withColumn("age", age_number())
    return derived_features(h).select("record_id", "age_x_trestbps", "chol_per_thalach")


STANDARDIZED = ["trestbps", "chol", "thalach", "oldpeak"]
STANDARDIZE_COLUMNS_SQL = (
    "WITH s AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in STANDARDIZED)
    + " FROM heart_records) SELECT record_id, "
    + ", ".join(f"CASE WHEN s_{c} = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in STANDARDIZED)
    + " FROM heart_records, s"
)


def standardize_columns_query(spark: SparkSession, root: str) -> DataFrame:
    from tabprep.operators import features

    h = heart_records(spark, root).select("record_id", *STANDARDIZED)
    return features.standardize(h, STANDARDIZED)


HEART_CLASS_BALANCE_SQL = """
SELECT target, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM heart_records GROUP BY target
"""


def heart_class_balance_query(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_balance(heart_records(spark, root), "target")


HEART_SCATTER_BINS_SQL = f"""
WITH d AS (SELECT {AGE_SQL} AS x, thalach AS y, target FROM heart_records),
u AS (SELECT * FROM d WHERE x IS NOT NULL AND y IS NOT NULL),
r AS (SELECT min(x) x0, max(x) x1, min(y) y0, max(y) y1 FROM u),
b AS (SELECT CASE WHEN (x1 - x0) / 20 > 0 THEN least(CAST(floor((x - x0) / ((x1 - x0) / 20)) AS INTEGER), 19) ELSE 0 END AS x_bin,
             CASE WHEN (y1 - y0) / 20 > 0 THEN least(CAST(floor((y - y0) / ((y1 - y0) / 20)) AS INTEGER), 19) ELSE 0 END AS y_bin,
             target FROM u, r)
SELECT x_bin, y_bin, target, count(*) AS n FROM b GROUP BY x_bin, y_bin, target
"""


def heart_scatter_bins_query(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    h = heart_records(spark, root)
    return profile.scatter_bins(h, age_number(), F.col("thalach"), "target", bins)


# ---- band lookups -------------------------------------------------------------

SMOKE_BAND_LOOKUP_SQL = f"""
WITH p AS (SELECT record_id, {AGE_SQL} AS age FROM heart_records)
SELECT p.record_id, p.age, b.band_id, b.rate
FROM p LEFT JOIN (SELECT * FROM rate_bands WHERE source = 1) b
  ON p.age >= b.lo AND (b.hi IS NULL OR p.age <= b.hi)
"""


def smoke_band_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    h = heart_records(spark, root).select("record_id", age_number().alias("age"))
    bands = load_table(spark, root, "rate_bands")
    return enrich.band_lookup(h, "age", bands, source=1, fields=("band_id", "rate"))


SMOKE_BAND_ADJUSTED_SQL = f"""
WITH p AS (SELECT record_id, {AGE_SQL} AS age, sex FROM heart_records)
SELECT p.record_id, p.age, p.sex,
       CASE WHEN p.sex = 0 THEN b.rate WHEN p.sex = 1 THEN round(b.rate * b.male_ratio, 3) END AS rate_adjusted
FROM p LEFT JOIN (SELECT * FROM rate_bands WHERE source = 2) b
  ON p.age >= b.lo AND (b.hi IS NULL OR p.age <= b.hi)
"""


def smoke_band_adjusted_query(spark: SparkSession, root: str) -> DataFrame:
    h = heart_records(spark, root).select("record_id", age_number().alias("age"), "sex")
    found = enrich.band_lookup(h, "age", load_table(spark, root, "rate_bands"), source=2, fields=("rate", "male_ratio"))
    adj = enrich.adjusted_rate(F.col("rate"), F.col("male_ratio"), F.col("sex"), digits=3, strict_group=True)
    return found.select("record_id", "age", "sex", adj.cast("double").alias("rate_adjusted"))


SMOKE_IMPUTE_FROM_LOOKUP_SQL = f"""
WITH p AS (SELECT record_id, smoke, {AGE_SQL} AS age FROM heart_records)
SELECT p.record_id, p.smoke,
       CASE WHEN p.smoke IN (0, 1) THEN p.smoke ELSE coalesce(b.rate, 0.0) END AS smoke_source1
FROM p LEFT JOIN (SELECT * FROM rate_bands WHERE source = 1) b
  ON p.age >= b.lo AND (b.hi IS NULL OR p.age <= b.hi)
"""


def smoke_impute_from_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    h = heart_records(spark, root).select("record_id", "smoke", age_number().alias("age"))
    found = enrich.band_lookup(h, "age", load_table(spark, root, "rate_bands"), source=1, fields=("rate",))
    est = enrich.observed_or_estimate(F.col("smoke"), F.col("rate"), default=0.0)
    return found.select("record_id", "smoke", est.alias("smoke_source1"))


# ---- cleaning recipes -----------------------------------------------------------


def _age_bands(rates: list, section: str) -> list[dict]:
    """Bands of one section of a release: the label's first number to its second, or without an end."""
    found = []
    for r in rates:
        ends = [int(n) for n in re.findall("[0-9]+", r["label"] or "")]
        if r["section"] == section and ends and r["pct"] is not None:
            found.append({"lo": ends[0], "hi": ends[1] if len(ends) > 1 else None, "rate": r["pct"] / 100})
    return found


def smoke_from_pages(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored smoking status and two estimates of a missing one, by the rates of the newest page.

    The first estimate is the rate of the age's band in the table, or 0. The second is that of the
    list, scaled for men by the rate of men over that of women. Only the one page's rates are collected.
    """
    newest = pages.orderBy(F.desc("fetched_at"), F.desc("page_id")).limit(1)
    rates = markup.smoke_rates(newest).orderBy("section", "row_no").collect()
    by_sex = {r["label"]: r["pct"] for r in rates if r["section"] == "sex_list"}
    men, women = by_sex.get("Adult men"), by_sex.get("Adult women")
    ratio = F.lit(men / women if men is not None and women else None).cast("double")
    age, sex, smoke = age_number(), F.col("sex"), F.col("smoke")
    listed = enrich.band_value(age, _age_bands(rates, "age_list"), "rate")
    table = enrich.band_value(age, _age_bands(rates, "age_table"), "rate")
    return records.select(
        "record_id",
        "smoke",
        enrich.observed_or_estimate(smoke, table, default=0.0).alias("smoke_source1"),
        enrich.observed_or_estimate(smoke, F.when(sex == 0, listed).when(sex == 1, listed * ratio)).alias("smoke_source2"),
    )


def heart_smoke_from_pages_query(spark: SparkSession, root: str) -> DataFrame:
    return smoke_from_pages(heart_records(spark, root), load_table(spark, root, "rate_pages"))


def _fill(c: str, value, dtype: str = "double"):
    return F.coalesce(F.col(c), F.lit(value).cast(dtype))


def clean_basic(raw: DataFrame) -> DataFrame:
    """First recipe: repair age, median-fill pressure and cholesterol, mode-fill pain flags,
    drop rows missing age, pressure or cholesterol, trim the site.

    All statistics come from all input rows, before the drop, in one pass.
    """
    df = clean.coerce_numeric(raw, ["age"])
    age = F.col("age")
    st = stats.fit_statistics(
        df,
        medians={"age": F.when(age > 0, age), "trestbps": F.col("trestbps"), "chol": F.col("chol")},
        modes={"painloc": F.col("painloc"), "painexer": F.col("painexer")},
    )
    med, mode = st["median"], st["mode"]
    out = df.select(
        *[
            {
                "age": F.when(age < 0, F.lit(med["age"]).cast("double")).otherwise(age),
                "trestbps": _fill("trestbps", med["trestbps"]),
                "chol": _fill("chol", med["chol"]),
                "painloc": _fill("painloc", mode["painloc"]),
                "painexer": _fill("painexer", mode["painexer"]),
            }
            .get(c, F.col(c))
            .alias(c)
            for c in df.columns
        ]
    )
    out = clean.drop_missing(out, ["age", "trestbps", "chol"])
    return clean.trim_strings(out, ["site"])


HEART_CLEAN_BASIC_SQL = f"""
WITH p AS (SELECT * REPLACE ({AGE_SQL} AS age) FROM heart_records),
m AS (SELECT quantile_cont(age, 0.5) FILTER (WHERE age > 0) AS m_age,
             quantile_cont(trestbps, 0.5) AS m_t, quantile_cont(chol, 0.5) AS m_c FROM p),
f AS (SELECT p.* REPLACE (
        CASE WHEN age < 0 THEN m_age ELSE age END AS age,
        coalesce(trestbps, m_t) AS trestbps, coalesce(chol, m_c) AS chol,
        coalesce(painloc, {_mode_sql('painloc')}) AS painloc,
        coalesce(painexer, {_mode_sql('painexer')}) AS painexer,
        regexp_replace(site, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS site)
      FROM p, m)
SELECT * FROM f WHERE age IS NOT NULL AND trestbps IS NOT NULL AND chol IS NOT NULL
"""


def heart_clean_basic_query(spark: SparkSession, root: str) -> DataFrame:
    return clean_basic(heart_records(spark, root))


def clean_nullify(raw: DataFrame, bands: DataFrame) -> DataFrame:
    """Second recipe: out-of-range values to NULL, median and mode fills, flag repair by
    median, and two smoking-rate estimates from age bands, then mode-filled.

    Each step's statistics are taken after the steps before it; steps that do
    not depend on each other share one pass, so the recipe reads the data twice.
    """
    df = clean.coerce_numeric(raw, ["age"])
    df = clean.null_out_of_range(df, {"trestbps": (100, None), "oldpeak": (0, 4), **{c: (None, 1) for c in FLAGS}})
    age = F.col("age")
    filled_by_median = ["thaldur", "thalach", *FLAGS]
    filled_by_mode = ["painloc", "painexer", "exang", "slope"]
    st = stats.fit_statistics(
        df,
        medians={"age": F.when(age > 0, age), **{c: F.col(c) for c in filled_by_median}},
        modes={c: F.col(c) for c in filled_by_mode},
    )
    med, mode = st["median"], st["mode"]
    fixes = {"age": F.when(age < 0, F.lit(med["age"]).cast("double")).otherwise(age)}
    fixes.update({c: _fill(c, med[c]) for c in filled_by_median})
    fixes.update({c: _fill(c, mode[c]) for c in filled_by_mode})
    df = df.select(*[fixes.get(c, F.col(c)).alias(c) for c in df.columns])
    s1 = enrich.load_bands(bands, source=1)
    s2 = enrich.load_bands(bands, source=2)
    df = df.select(
        "*",
        enrich.band_value(F.col("age"), s1, "rate").cast("double").alias("smoke_source1"),
        enrich.adjusted_band_rate(F.col("age"), F.col("sex"), s2, digits=None, strict_group=False)
        .cast("double")
        .alias("smoke_source2"),
    )
    last = ["smoke", "smoke_source1", "smoke_source2"]
    mode2 = stats.fit_statistics(df, modes={c: F.col(c) for c in last})["mode"]
    return df.select(*[_fill(c, mode2[c]).alias(c) if c in last else F.col(c) for c in df.columns])


HEART_CLEAN_NULLIFY_SQL = f"""
WITH p AS (SELECT * REPLACE ({AGE_SQL} AS age) FROM heart_records),
a AS (SELECT p.* REPLACE (
        CASE WHEN age < 0 THEN (SELECT quantile_cont(age, 0.5) FROM p WHERE age > 0) ELSE age END AS age,
        CASE WHEN trestbps >= 100 THEN trestbps END AS trestbps,
        CASE WHEN oldpeak >= 0 AND oldpeak <= 4 THEN oldpeak END AS oldpeak,
        {', '.join(f'CASE WHEN {c} <= 1 THEN {c} END AS {c}' for c in FLAGS)}) FROM p),
b AS (SELECT a.* REPLACE (
        {', '.join(f'coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM a)) AS {c}' for c in ['thaldur', 'thalach'] + FLAGS)},
        {', '.join(f"coalesce({c}, {_mode_sql(c, 'a')}) AS {c}" for c in ['painloc', 'painexer', 'exang', 'slope'])}) FROM a),
s AS (SELECT b.*, b1.rate AS smoke_source1,
             CASE WHEN b.sex = 1 THEN b2.rate * b2.male_ratio ELSE b2.rate END AS smoke_source2
      FROM b
      LEFT JOIN (SELECT * FROM rate_bands WHERE source = 1) b1 ON b.age >= b1.lo AND (b1.hi IS NULL OR b.age <= b1.hi)
      LEFT JOIN (SELECT * FROM rate_bands WHERE source = 2) b2 ON b.age >= b2.lo AND (b2.hi IS NULL OR b.age <= b2.hi))
SELECT s.* REPLACE ({', '.join(f"coalesce({c}, {_mode_sql(c, 's')}) AS {c}" for c in ['smoke', 'smoke_source1', 'smoke_source2'])})
FROM s
"""


def heart_clean_nullify_query(spark: SparkSession, root: str) -> DataFrame:
    return clean_nullify(heart_records(spark, root), load_table(spark, root, "rate_bands"))


CLAMP_COLUMNS = [
    "record_id", "site", "age", "sex", "cp", "painloc", "painexer", "trestbps", "chol", "fbs", "prop", "nitr", "pro",
    "diuretic", "thaldur", "thalach", "exang", "slope", "oldpeak", "target", "smoke_source1", "smoke_source2",
]


def clean_clamp(raw: DataFrame, bands: DataFrame) -> DataFrame:
    """Third recipe: clamp ranges, mean and mode fills, flag repair, and observed-or-estimated
    smoking columns replacing the raw one.

    Statistics come from all rows, in one pass, before rows without a usable
    age are dropped; age is truncated to INT before the band lookups.
    """
    df = clean.coerce_numeric(raw, ["age"])
    age = F.col("age")
    means = ["painexer", "thaldur", "thalach"]
    modes = ["painloc", "exang", "slope", "target"]
    st = stats.fit_statistics(
        df,
        lower_medians={"age": F.when(age > 0, age)},
        means={c: F.col(c) for c in means},
        modes={**{c: F.col(c) for c in modes}, **{f"flag_{c}": F.when(F.col(c).isin(0, 1), F.col(c)) for c in FLAGS}},
    )
    fixes = {"age": F.when(age <= 0, F.lit(st["lower"]["age"]).cast("double")).otherwise(age)}
    fixes.update({c: _fill(c, st["mean"][c]) for c in means})
    fixes.update({c: _fill(c, st["mode"][c], df.schema[c].dataType.simpleString()) for c in modes})
    for c in FLAGS:
        fill = st["mode"][f"flag_{c}"] or 0.0
        fixes[c] = F.when(F.col(c).isNull() | (F.col(c) > 1), F.lit(float(fill))).otherwise(F.col(c))
    df = df.select(*[fixes.get(c, F.col(c)).alias(c) for c in df.columns])
    df = clean.clip(df, {"trestbps": (100.0, None), "oldpeak": (0.0, 4.0)})
    df = df.withColumn("age", truncate_to_int(F.col("age"))).where(F.col("age").isNotNull())
    df = df.withColumn("sex", truncate_to_int(F.col("sex")))
    s1 = enrich.load_bands(bands, source=1)
    s2 = enrich.load_bands(bands, source=2)
    smoke = F.col("smoke")
    src1 = enrich.observed_or_estimate(smoke, enrich.band_value(F.col("age"), s1, "rate"), default=0.0)
    src2 = enrich.observed_or_estimate(smoke, enrich.adjusted_band_rate(F.col("age"), F.col("sex"), s2, 3, True))
    df = df.select("*", src1.alias("smoke_source1"), src2.alias("smoke_source2"))
    return df.select(*CLAMP_COLUMNS)


def heart_clean_clamp_query(spark: SparkSession, root: str) -> DataFrame:
    return clean_clamp(heart_records(spark, root), load_table(spark, root, "rate_bands"))


def numeric_feature_columns(df: DataFrame, exclude=("record_id", "target")) -> list[str]:
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def preprocess_by_type_query(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned records prepared for modelling: numeric block then site indicators."""
    from tabprep.operators import features

    cleaned = clean_basic(heart_records(spark, root))
    numeric = numeric_feature_columns(cleaned)
    fitted = features.preprocess_fit(cleaned, numeric, ["site"])
    return features.preprocess_apply(cleaned, fitted, ["record_id", "target"])


CORRELATED_MEASURES = ["trestbps", "chol", "thaldur", "thalach", "oldpeak"]
HEART_FEATURE_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS r FROM heart_records"
    for a in CORRELATED_MEASURES
    for b in CORRELATED_MEASURES
)


def heart_feature_correlation_query(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of heart measurements, with pair counts."""
    return profile.correlation(heart_records(spark, root), CORRELATED_MEASURES)


def heart_records_head_query(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A top-n preview of the cleaned records in record_id order (a partial top-n per task, then a merge)."""
    from tabprep.operators import relational

    return relational.head(clean_basic(heart_records(spark, root)), n, ["record_id", "site"])


HEART_RECORDS_HEAD_SQL = f"SELECT * FROM ({HEART_CLEAN_BASIC_SQL}) ORDER BY record_id, site LIMIT 10"
