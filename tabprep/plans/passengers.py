"""Ship passengers: categorical fills and encodings, exact holdout split, tuned survival forest."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import keyword_only
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabprep.functions.random import keyed_uniform
from tabprep.operators import clean, evaluate, features, forests, sampling
from tabprep.operators.features import PairwiseProduct
from tabprep.operators.models import TREE_SETTINGS
from tabprep.sources.tables import cut_lineage, load_table, work_dir

CATEGORIES = ["sex", "cabin", "embarked"]
# Vocabulary of the passenger indicators, sorted and complete.
ONE_HOT_VOCABULARY = {"sex": ["female", "male"], "embarked": ["C", "Q", "S"]}
INDEXED = ["sex", "embarked", "cabin"]
SEED = 42
SURVIVAL_DEPTHS = [2, 4, 6, 8, 10]
SURVIVAL_FOLDS = 3


def passengers(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "passengers")


IMPUTE_CONSTANT_CATEGORY_SQL = (
    "SELECT passenger_id, " + ", ".join(f"coalesce({c}, 'missing') AS {c}" for c in CATEGORIES) + " FROM passengers"
)


def impute_constant_category_query(spark: SparkSession, root: str) -> DataFrame:
    p = passengers(spark, root).select("passenger_id", *CATEGORIES)
    return clean.impute_constant(p, CATEGORIES, "missing")


ONE_HOT_PASSENGERS_SQL = "SELECT passenger_id, " + ", ".join(
    f"CASE WHEN {c} = '{v}' THEN 1 ELSE 0 END AS {c}_{v}" for c, vs in ONE_HOT_VOCABULARY.items() for v in vs
) + " FROM passengers"


def one_hot_passengers_query(spark: SparkSession, root: str) -> DataFrame:
    p = passengers(spark, root).select("passenger_id", *ONE_HOT_VOCABULARY)
    return features.one_hot(p, ONE_HOT_VOCABULARY, out_type="int")


def _index_sql(c: str) -> str:
    return (
        f"(SELECT v, row_number() OVER (ORDER BY cnt DESC, v ASC) - 1 AS idx FROM "
        f"(SELECT {c} AS v, count(*) AS cnt FROM passengers WHERE {c} IS NOT NULL GROUP BY {c}))"
    )


INDEX_BY_FREQUENCY_SQL = (
    "SELECT p.passenger_id, "
    + ", ".join(f"CAST(coalesce(i_{c}.idx, 0) AS DOUBLE) AS {c}_index" for c in INDEXED)
    + " FROM passengers p "
    + " ".join(f"LEFT JOIN {_index_sql(c)} i_{c} ON p.{c} = i_{c}.v" for c in INDEXED)
)


def index_by_frequency_query(spark: SparkSession, root: str) -> DataFrame:
    p = passengers(spark, root)
    codes = features.index_by_frequency_fit(p, INDEXED)
    out = features.index_by_frequency_apply(p, codes, INDEXED)
    return out.select("passenger_id", *[f"{c}_index" for c in INDEXED])


def uniform_sql(seed: int, key_sql: str) -> str:
    """DuckDB form of the keyed uniform used by the sampling operators."""
    return f"((CAST(('0x' || substr(md5('{seed}:' || {key_sql}), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0)"


SPLIT_RANDOM_HOLDOUT_SQL = f"""
WITH u AS (SELECT passenger_id, {uniform_sql(SEED, 'CAST(passenger_id AS VARCHAR)')} AS u,
                  CAST(passenger_id AS VARCHAR) AS k FROM passengers),
r AS (SELECT *, row_number() OVER (ORDER BY u, k) - 1 AS rk, count(*) OVER () AS n FROM u)
SELECT passenger_id, CASE WHEN rk < ceil(n * 0.2) THEN 'test' ELSE 'train' END AS split FROM r
"""


def split_random_holdout_query(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    p = passengers(spark, root).select("passenger_id")
    return sampling.split_exact(p, test_size, seed, ["passenger_id"]).select("passenger_id", "split")


class InvalidIndexToMostFrequent(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replace the extra 'invalid' index of string-indexed columns by index 0, the most frequent.

    The number of known labels is read from each column's ML metadata, so the
    stage works on whatever indexer was fitted before it in the same pipeline.
    The output is a plain double (an ordinal code), without nominal metadata.
    """

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = {}
        for c in self.getInputCols():
            meta = dataset.schema[c].metadata.get("ml_attr", {})
            labels = meta.get("vals", [])
            known = len([v for v in labels if v != "__unknown"])
            exprs[c] = F.when(F.col(c) >= F.lit(float(known)), F.lit(0.0)).otherwise(F.col(c)).cast("double")
        return dataset.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in dataset.columns])


def survival_features(rows: DataFrame, train: DataFrame, numeric: list[str], strings: list[str]) -> DataFrame:
    """Add ``features``: strings by training frequency, numbers with missing ones as the training mean, pairwise products.

    NULL and unseen strings count as the most frequent one. A column may have any number of values:
    their indexes stay in a table.
    """
    idx_cols = [f"{c}_index" for c in strings]
    imp_cols = [f"{c}_imp" for c in numeric]
    pairs = [(a, b) for i, a in enumerate(imp_cols) for b in imp_cols[i + 1 :]]
    codes = cut_lineage(features.index_by_frequency_fit(train, strings))
    numbers = Pipeline(
        stages=[
            Imputer(inputCols=numeric, outputCols=imp_cols, strategy="mean"),
            PairwiseProduct(inputCols=[f"{a}*{b}" for a, b in pairs], outputCols=[f"{a}_{b}" for a, b in pairs]),
        ]
    )
    ready = features.index_by_frequency_apply(numbers.fit(train).transform(rows), codes, strings)
    return features.assemble_features(ready, idx_cols + imp_cols + [f"{a}_{b}" for a, b in pairs])


def survival_forest(df: DataFrame, label: str = "survived", exclude=("passenger_id", "name"), seed: int = SEED):
    """Seeded 80/20 split, 3-fold depth search by ROC AUC on the 80%, test AUC on the 20%.

    Returns (best depth, mean fold AUC of that depth, test AUC). Every fitted statistic (string
    indexes, means) comes from the rows that the forest is trained on. Per fold, rows are prepared once
    and one forest of the largest depth is grown, whose tops are the forests of less depth.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in (label, *exclude)]
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]
    data = df.select(
        exclude[0], F.col(label).cast("double").alias("label"), *[F.col(c).cast("double").alias(c) for c in numeric], *strings
    )
    fold = F.floor(keyed_uniform(seed + 1, exclude[0]) * SURVIVAL_FOLDS).cast("int")
    split = cut_lineage(sampling.split_exact(data, 0.2, seed, [exclude[0]]).withColumn("fold", fold))
    train = split.where(F.col("split") == "train")
    forest = RandomForestClassifier(seed=seed, **TREE_SETTINGS)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC")
    base = work_dir(df.sparkSession, "survival-forest")

    def fold_scores(f: int) -> list[float]:
        rows = cut_lineage(survival_features(train, train.where(F.col("fold") != f), numeric, strings).select("label", "fold", "features"))
        grown = forest.copy({forest.maxDepth: max(SURVIVAL_DEPTHS)}).fit(rows.where(F.col("fold") != f))
        nodes = forests.forest_nodes(df.sparkSession, grown, f"{base}/{f}")
        settings = [(forest.getNumTrees(), depth) for depth in SURVIVAL_DEPTHS]
        leads = cut_lineage(forests.forest_leads(rows.where(F.col("fold") == f), nodes, settings))
        return [auc.evaluate(leads, {auc.rawPredictionCol: f"lead_{i}"}) for i in range(len(settings))]

    with ThreadPoolExecutor(max_workers=SURVIVAL_FOLDS) as pool:
        means = [sum(scores) / SURVIVAL_FOLDS for scores in zip(*pool.map(fold_scores, range(SURVIVAL_FOLDS)))]
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    rows = cut_lineage(survival_features(split, train, numeric, strings).select("label", "split", "features"))
    model = forest.copy({forest.maxDepth: SURVIVAL_DEPTHS[best]}).fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows.where(F.col("split") == "test")).withColumn("score", vector_to_array("probability")[1])
    return SURVIVAL_DEPTHS[best], float(means[best]), evaluate.roc_auc_value(scored, "label", "score")


def passenger_survival_forest_query(spark: SparkSession, root: str) -> DataFrame:
    depth, cv_auc, test_auc = survival_forest(passengers(spark, root))
    return spark.createDataFrame([(depth, cv_auc, test_auc)], "best_max_depth int, cv_auc double, test_auc double")
