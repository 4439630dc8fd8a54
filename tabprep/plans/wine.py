"""Wine samples: summaries, z-score cleaning, encodings, min-max scaling, engineered feature sets,
a champion-challenger contest between them and a noise-robustness test of the chosen model."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.random import keyed_normal
from tabprep.operators import clean, evaluate, features, models, profile, sampling
from tabprep.sources.tables import cut_lineage, load_table, work_dir

MEASUREMENTS = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides", "free_sulfur_dioxide",
    "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]
WINE_COLUMNS = ["sample_id", *MEASUREMENTS, "color", "quality"]
SEED = 42


def wine_samples(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "wine_samples")


def _long(cols) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM wine_samples WHERE {c} IS NOT NULL" for c in cols
    )


DESCRIBE_NUMERIC_SQL = f"""
WITH l AS ({_long(MEASUREMENTS + ['quality'])})
SELECT column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM l GROUP BY column_name
"""


def describe_numeric_query(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(wine_samples(spark, root), MEASUREMENTS + ["quality"])


def zscore_clean(df: DataFrame) -> DataFrame:
    """Drop incomplete rows, then drop outliers column by column (sequential z-score, cut 3.01)."""
    return clean.zscore_filter(clean.drop_missing(df), MEASUREMENTS, factor=3.0, tol=0.01, sequential=True)


def _zscore_sql() -> str:
    steps = ["s0 AS (SELECT * FROM wine_samples WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in WINE_COLUMNS) + ")"]
    for i, c in enumerate(MEASUREMENTS, start=1):
        prev = f"s{i - 1}"
        steps.append(
            f"s{i} AS (SELECT {prev}.* FROM {prev}, (SELECT avg({c}) AS m, stddev_samp({c}) AS s FROM {prev}) st "
            f"WHERE st.s IS NULL OR st.s = 0 OR abs({prev}.{c} - st.m) / st.s < 3.01)"
        )
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM s{len(MEASUREMENTS)}"


WINE_ZSCORE_FILTER_SQL = _zscore_sql()


def wine_zscore_filter_query(spark: SparkSession, root: str) -> DataFrame:
    return zscore_clean(wine_samples(spark, root))


WINE_LABEL_ENCODE_SQL = """
SELECT w.sample_id, w.color, CAST(c.code AS INTEGER) AS color_encoded
FROM wine_samples w LEFT JOIN
  (SELECT color, row_number() OVER (ORDER BY color) - 1 AS code FROM (SELECT DISTINCT color FROM wine_samples WHERE color IS NOT NULL)) c
  ON w.color = c.color
"""


def wine_label_encode_query(spark: SparkSession, root: str) -> DataFrame:
    w = wine_samples(spark, root).select("sample_id", "color")
    return features.label_encode(w, "color")


WINE_MINMAX_FIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS name, min({c}) AS data_min, max({c}) AS data_max, "
    f"CASE WHEN max({c}) = min({c}) THEN 1.0 ELSE 1.0 / (max({c}) - min({c})) END AS scale, "
    f"-min({c}) * CASE WHEN max({c}) = min({c}) THEN 1.0 ELSE 1.0 / (max({c}) - min({c})) END AS min FROM wine_samples"
    for c in MEASUREMENTS
)


def minmax_statistics(spark: SparkSession, df: DataFrame, cols=MEASUREMENTS) -> DataFrame:
    return features.minmax_fit(df, cols)


def wine_minmax_fit_query(spark: SparkSession, root: str) -> DataFrame:
    """Fit the statistics and append them to the scaling statistics table."""
    st = minmax_statistics(spark, wine_samples(spark, root))
    path = work_dir(spark, "wine-scaling") + "/scaling_statistics"
    st.write.mode("append").parquet(path)
    return spark.read.parquet(path)


WINE_MINMAX_APPLY_SQL = (
    "WITH s AS (SELECT "
    + ", ".join(
        f"CASE WHEN max({c}) = min({c}) THEN 1.0 ELSE 1.0 / (max({c}) - min({c})) END AS s_{c}, min({c}) AS lo_{c}"
        for c in MEASUREMENTS
    )
    + " FROM wine_samples) SELECT sample_id, "
    + ", ".join(f"{c} * s_{c} + (-lo_{c} * s_{c}) AS {c}" for c in MEASUREMENTS)
    + ", color, quality FROM wine_samples, s"
)


def wine_minmax_apply_query(spark: SparkSession, root: str) -> DataFrame:
    w = wine_samples(spark, root)
    return features.minmax_apply(w, minmax_statistics(spark, w))


WINE_MINMAX_INVERT_SQL = "SELECT * FROM wine_samples"


def wine_minmax_invert_query(spark: SparkSession, root: str) -> DataFrame:
    w = wine_samples(spark, root)
    st = minmax_statistics(spark, w)
    return features.minmax_invert(features.minmax_apply(w, st), st)


def _pair_names():
    return [(a, b) for i, a in enumerate(MEASUREMENTS) for b in MEASUREMENTS[i + 1 :]]


WINE_PAIRWISE_MAX_SQL = "SELECT sample_id, " + ", ".join(
    f"CASE WHEN {a} IS NULL THEN {b} WHEN {b} IS NULL THEN {a} ELSE greatest({a}, {b}) END AS max_{a}_{b}"
    for a, b in _pair_names()
) + " FROM wine_samples"


def wine_pairwise_max_query(spark: SparkSession, root: str) -> DataFrame:
    w = wine_samples(spark, root).select("sample_id", *MEASUREMENTS)
    out = features.pairwise_max(w, MEASUREMENTS)
    return out.select("sample_id", *[f"max_{a}_{b}" for a, b in _pair_names()])


# ---- models ---------------------------------------------------------------------


def _logistic(n_train: int) -> LogisticRegression:
    """Multinomial logistic regression with scikit-learn's default strength C = 1."""
    return LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", regParam=1.0 / max(n_train, 1),
        standardization=False, maxIter=200,
    )


def _fit_accuracy(train: DataFrame, valid: DataFrame, cols, stats_df: DataFrame):
    tr = models.with_features(features.minmax_apply(train, stats_df), cols).withColumn("label", F.col("quality").cast("double"))
    va = models.with_features(features.minmax_apply(valid, stats_df), cols).withColumn("label", F.col("quality").cast("double"))
    n = tr.count()
    model = _logistic(n).fit(tr)
    acc = evaluate.accuracy_value(model.transform(va), "label", "prediction")
    return model, acc


def majority_share(train: DataFrame, test: DataFrame, label: str = "quality") -> float:
    """Share, among test rows, of the most frequent training class (smallest on ties)."""
    top = train.groupBy(label).count().orderBy(F.desc("count"), F.asc(label)).first()[label]
    return test.agg(F.avg((F.col(label) == F.lit(top)).cast("double"))).first()[0]


def wine_quality_logistic(df: DataFrame, seed: int = SEED) -> tuple[int, int, float, float]:
    """Drop incomplete rows, seeded 80/20 split, min-max scale with training statistics, fit and score."""
    kept = clean.drop_missing(df, MEASUREMENTS)
    split = sampling.split_exact(kept, 0.2, seed, ["sample_id"])
    split = cut_lineage(split)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    st = features.minmax_fit(train, MEASUREMENTS)
    _, acc = _fit_accuracy(train, test, MEASUREMENTS, st)
    return train.count(), test.count(), acc, majority_share(train, test)


def wine_quality_logistic_query(spark: SparkSession, root: str) -> DataFrame:
    row = wine_quality_logistic(wine_samples(spark, root))
    return spark.createDataFrame([row], "n_train bigint, n_test bigint, test_accuracy double, majority_share double")


def feature_sets(df: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """Add pairwise maxima and products of the measurements; name the three feature sets."""
    pairs = _pair_names()
    out = features.pairwise_max(df, MEASUREMENTS, name="max_{a}_{b}")
    out = features.pairwise_products(out, MEASUREMENTS, squares=False, name="{a}_x_{b}", out_type="double")
    sets = {
        "base": list(MEASUREMENTS),
        "max": list(MEASUREMENTS) + [f"max_{a}_{b}" for a, b in pairs],
        "product": list(MEASUREMENTS) + [f"{a}_x_{b}" for a, b in pairs],
    }
    return out, sets


def feature_set_contest(spark: SparkSession, df: DataFrame, out_dir: str, seed: int = SEED, tol: float = 0.01) -> dict:
    """Clean, split, engineer three feature sets, fit each on an inner split and promote one.

    Persists the cleaned table, the train and test splits and the scaling
    statistics table (with rows for engineered features) below ``out_dir``.
    Returns the validation accuracies, the decision, the chosen model and the
    pieces the noise test needs.
    """
    cleaned = zscore_clean(df)
    colors = features.label_encode_fit(cleaned, "color")
    cleaned = features.label_encode(cleaned, "color", colors).drop("color")
    cleaned.write.mode("overwrite").parquet(f"{out_dir}/cleaned")
    cleaned = spark.read.parquet(f"{out_dir}/cleaned")
    split = sampling.split_exact(cleaned, 0.2, seed, ["sample_id"])
    split.where(F.col("split") == "train").drop("split").write.mode("overwrite").parquet(f"{out_dir}/train")
    split.where(F.col("split") == "test").drop("split").write.mode("overwrite").parquet(f"{out_dir}/test")
    train = spark.read.parquet(f"{out_dir}/train")
    test = spark.read.parquet(f"{out_dir}/test")
    inner = sampling.split_exact(train, 0.2, seed + 1, ["sample_id"], name="part")
    inner = cut_lineage(feature_sets(inner)[0])
    _, sets = feature_sets(train.limit(0))
    fit_rows = inner.where(F.col("part") == "train")
    val_rows = inner.where(F.col("part") == "test")
    acc, fitted, stats_tables = {}, {}, []
    for name, cols in sets.items():
        st = features.minmax_fit(fit_rows, cols)
        stats_tables.append(st.withColumn("feature_set", F.lit(name)))
        model, acc[name] = _fit_accuracy(fit_rows, val_rows, cols, st)
        fitted[name] = (model, st)
    stats_all = stats_tables[0]
    for t in stats_tables[1:]:
        stats_all = stats_all.unionByName(t)
    stats_all.write.mode("overwrite").parquet(f"{out_dir}/scaling_statistics")
    decision, base, challenger = evaluate.champion_challenger(acc, "base", tol)
    return {
        "accuracy": acc,
        "decision": decision,
        "base": base,
        "challenger": challenger,
        "model": fitted[decision][0],
        "stats": fitted[decision][1],
        "columns": sets[decision],
        "test": test,
        "val_majority": majority_share(fit_rows, val_rows),
    }


def noise_robustness(
    test: DataFrame, model, stats_df: DataFrame, cols, sd: float = 1.2, trials: int = 50, seed: int = SEED
) -> DataFrame:
    """Clean accuracy (trial 0), then accuracy under seeded Gaussian noise on the raw measurements.

    All trials run as one job: test rows are replicated per trial, noise is a
    keyed normal of (seed, trial, sample, column), engineered features and
    scaling are recomputed from the noisy values with training statistics, and
    accuracy is a group-by over trials.
    """
    t = test.select("*", F.explode(F.sequence(F.lit(0), F.lit(trials))).alias("trial"))
    noisy = t.select(
        *[
            (F.col(c) + F.when(F.col("trial") > 0, F.lit(sd) * keyed_normal(seed, "trial", "sample_id", F.lit(c))).otherwise(0.0)).alias(c)
            if c in MEASUREMENTS
            else F.col(c)
            for c in t.columns
        ]
    )
    engineered, _ = feature_sets(noisy)
    x = models.with_features(features.minmax_apply(engineered, stats_df), cols).withColumn("label", F.col("quality").cast("double"))
    scored = model.transform(x)
    per_trial = scored.groupBy("trial").agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    return evaluate.running_interval(per_trial).select("trial", "accuracy", "mean_acc", "se", "lo", "hi")


def wine_feature_set_contest_query(spark: SparkSession, root: str) -> DataFrame:
    out_dir = work_dir(spark, "wine-contest")
    r = feature_set_contest(spark, wine_samples(spark, root), out_dir)
    noise = noise_robustness(r["test"], r["model"], r["stats"], r["columns"])
    noise.write.mode("overwrite").parquet(f"{out_dir}/noise_test")
    rows = [(k, float(v), k == r["decision"]) for k, v in r["accuracy"].items()]
    return spark.createDataFrame(rows, "feature_set string, val_accuracy double, chosen boolean")


def wine_noise_robustness_query(spark: SparkSession, root: str) -> DataFrame:
    r = feature_set_contest(spark, wine_samples(spark, root), work_dir(spark, "wine-noise"))
    return noise_robustness(r["test"], r["model"], r["stats"], r["columns"])


def champion_challenger_query(spark: SparkSession, root: str) -> DataFrame:
    r = feature_set_contest(spark, wine_samples(spark, root), work_dir(spark, "wine-decision"))
    return spark.createDataFrame(
        [(r["decision"], float(r["base"]), float(r["challenger"]))],
        "decision string, base_accuracy double, best_challenger_accuracy double",
    )
