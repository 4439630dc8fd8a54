"""Classifier training, tuning and scoring on Spark ML.

Estimators come from ``pyspark.ml``; settings use the scikit-learn vocabulary
the jobs were written in and are mapped onto MLlib:

- ``C`` (inverse L2 strength on unstandardized features) becomes
  ``regParam = 1 / (C * n)`` with ``standardization=False``;
- an unlimited tree depth becomes MLlib's maximum, 30.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.operators import evaluate
from tabprep.operators.kernel_svm import FourierMap

MAX_TREE_DEPTH = 30
# Tree learners: node statistics of up to 1 GB are gathered per pass over the data,
# and each row's node id is cached, so deep trees need far fewer passes.
TREE_SETTINGS = {"maxMemoryInMB": 1024, "cacheNodeIds": True}
# Learners keep each part of their training rows whole, with a count per row and tree.
ROWS_PER_PART = 100_000
FAMILIES = ("logistic_regression", "decision_tree", "random_forest", "gbt", "linear_svm")

# Parameter grids of each family, in the order they are searched.
GRIDS = {
    "logistic_regression": [{"C": c} for c in (0.01, 0.1, 1.0, 10.0)],
    "decision_tree": [{"max_depth": d} for d in (None, 10, 20, 30)],
    "random_forest": [{"n_trees": t, "max_depth": d} for t in (100, 200, 300) for d in (None, 10, 20)],
    "gbt": [{"rounds": r, "max_depth": d, "step": s} for r in (50, 100) for d in (3, 5) for s in (0.01, 0.1)],
    "linear_svm": [{"C": c} for c in (0.1, 1.0, 10.0)],
}


def params_text(params: dict) -> str:
    return ", ".join(f"{k}={'unlimited' if v is None else v}" for k, v in params.items())


def tree_depth(d) -> int:
    """MLlib's depth of a setting; None is unlimited."""
    return MAX_TREE_DEPTH if d is None else min(int(d), MAX_TREE_DEPTH)


def make_estimator(family: str, params: dict, n_train: int, features: str = "features", label: str = "label", seed: int = 7):
    """A configured MLlib classifier for one family and setting."""
    if family == "logistic_regression":
        c = float(params.get("C", 1.0))
        return LogisticRegression(
            featuresCol=features,
            labelCol=label,
            regParam=1.0 / (c * max(n_train, 1)),
            elasticNetParam=float(params.get("l1_ratio", 0.0)),
            standardization=False,
            maxIter=int(params.get("max_iter", 100)),
            family=params.get("family", "auto"),
        )
    if family == "decision_tree":
        return DecisionTreeClassifier(
            featuresCol=features, labelCol=label, maxDepth=tree_depth(params.get("max_depth")), seed=seed, **TREE_SETTINGS
        )
    if family == "random_forest":
        return RandomForestClassifier(
            featuresCol=features,
            labelCol=label,
            numTrees=int(params.get("n_trees", 100)),
            maxDepth=tree_depth(params.get("max_depth")),
            maxBins=int(params.get("max_bins", 32)),
            seed=seed,
            **TREE_SETTINGS,
        )
    if family == "gbt":
        return GBTClassifier(
            featuresCol=features,
            labelCol=label,
            maxIter=int(params.get("rounds", 50)),
            maxDepth=tree_depth(params.get("max_depth", 3)),
            stepSize=float(params.get("step", 0.1)),
            seed=seed,
            **TREE_SETTINGS,
        )
    if family == "linear_svm":
        c = float(params.get("C", 1.0))
        return LinearSVC(
            featuresCol=features, labelCol=label, regParam=1.0 / (c * max(n_train, 1)), standardization=False, maxIter=100
        )
    raise ValueError(f"unknown family {family}")


def with_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Feature columns as one vector column (array of doubles to a dense vector)."""
    return df.withColumn(out, array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])))


def spread_rows(df: DataFrame, rows: int, key: Sequence[str], most: int = ROWS_PER_PART) -> DataFrame:
    """Deal ``rows`` training rows out by ``key`` if they are more than ``most``, so that parts do not grow with the table."""
    if rows <= most:
        return df
    return df.repartition(max(math.ceil(rows / most), df.sparkSession.sparkContext.defaultParallelism), *key)


def scored(model, df: DataFrame, family: str) -> DataFrame:
    """Add ``score`` (positive-class probability, or the signed margin for SVMs) and ``prediction``."""
    out = model.transform(df)
    if family == "linear_svm" or "probability" not in out.columns:
        return out.withColumn("score", vector_to_array("rawPrediction")[1])
    return out.withColumn("score", vector_to_array("probability")[1])


def fit_score(family: str, params: dict, train: DataFrame, test: DataFrame, label: str = "label", n_train: int | None = None):
    """Fit on ``train`` (with a ``features`` column) and return (model, scored test)."""
    n = train.count() if n_train is None else n_train
    model = make_estimator(family, params, n, label=label).fit(train)
    return model, scored(model, test, family)


def metrics(scored_df: DataFrame, label: str = "label") -> dict:
    """Accuracy and ROC AUC of a scored frame."""
    acc = evaluate.accuracy_value(scored_df, label, "prediction")
    auc = evaluate.roc_auc_value(scored_df, label, "score")
    return {"accuracy": acc, "auc": auc}


def cross_validate(
    family: str, grid: Sequence[dict], data: DataFrame, k: int, metric: str = "accuracy", label: str = "label", fold: str = "fold"
) -> list[tuple[dict, float]]:
    """Mean fold score of each setting; ``fold`` holds 0..k-1 (for example stratified by class)."""
    results = []
    sizes = {r[fold]: r["n"] for r in data.groupBy(fold).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    for params in grid:
        scores = []
        for f in range(k):
            train = data.where(F.col(fold) != f)
            valid = data.where(F.col(fold) == f)
            _, s = fit_score(family, params, train, valid, label, n_train=total - sizes.get(f, 0))
            m = metrics(s, label)
            scores.append(m["accuracy"] if metric == "accuracy" else m["auc"])
        results.append((params, sum(scores) / len(scores)))
    return results


def best_setting(results: Sequence[tuple[dict, float]]) -> int:
    """Index of the highest mean score; the earlier setting wins ties."""
    best = 0
    for i, (_, s) in enumerate(results):
        if s > results[best][1]:
            best = i
    return best


def random_fourier_features(
    df: DataFrame, cols: Sequence[str], dims: int, gamma: float, seed: int, out: str = "features"
) -> DataFrame:
    """Map features x to sqrt(2 / D) * cos(W x + b), approximating the RBF kernel exp(-gamma ||x - y||^2).

    The map is drawn once from the seed on the driver; it runs per Arrow batch on executors.
    """
    mapping = FourierMap.draw(len(cols), dims, gamma, seed)
    keep = [c for c in df.columns if c not in cols]
    from pyspark.sql.types import ArrayType, DoubleType

    schema = df.select(*keep).schema.add("_rff", ArrayType(DoubleType()))

    def project(batches):
        import pandas as pd

        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype="float64")
            z = mapping(x)
            res = pdf[keep].copy()
            res["_rff"] = pd.Series(list(z), index=pdf.index)
            yield res

    mapped = df.select(*keep, *cols).mapInPandas(project, schema)
    return mapped.withColumn(out, array_to_vector("_rff")).drop("_rff")


def save_model(model, path: str) -> None:
    """Persist a fitted model or pipeline (overwriting) for batch scoring elsewhere."""
    model.write().overwrite().save(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def pipeline_of(*stages) -> Pipeline:
    return Pipeline(stages=list(stages))
