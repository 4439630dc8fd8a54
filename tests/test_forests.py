"""Settings of a forest grid, read from one forest."""

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabprep.operators import models
from tabprep.plans import heart_models, passengers


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up records whose class follows two of three measures, with exceptions."""
    x = [(F.xxhash64("id", F.lit(i)) % 1000 / 1000.0).alias(f"x{i}") for i in range(3)]
    data = spark.range(600, numPartitions=2).select("id", *x)
    target = ((F.col("x0") + F.col("x1") > 0) != (F.col("id") % 9 == 0)).cast("int")
    features = array_to_vector(F.array("x0", "x1", "x2")).alias("features")
    return data.select(
        F.col("id").alias("record_id"), F.lit(1).alias("_copy"), target.alias("target"), target.cast("double").alias("label"), features
    ).persist()


@pytest.mark.parametrize("family", ["random_forest", "decision_tree"])
def test_a_grid_grows_one_forest_per_fold(rows, monkeypatch, family):
    grown, make = [], models.make_estimator
    monkeypatch.setattr(models, "make_estimator", lambda family, params, *a, **b: grown.append(params) or make(family, params, *a, **b))
    trees = [{"n_trees": t} for t in (2, 4)] if family == "random_forest" else [{}]
    grid = [{**t, "max_depth": d} for t in trees for d in (1, 4, None)]
    scores, best, *_ = heart_models.search(family, grid, rows, k=3)
    assert len(grown) == 3
    assert len(scores) == len(grid) and scores[best] == max(scores) > 0.7


def test_passenger_strings_are_indexed_in_a_table(spark):
    """Columns with very many values, such as tickets, must not be gathered in one place."""
    schema = "ticket string, age double, fare double"
    train = spark.createDataFrame([("b", 1.0, 2.0), ("b", 3.0, None), ("a", None, 4.0)], schema)
    other = spark.createDataFrame([("a", None, 1.0), (None, 5.0, 1.0), ("new", 5.0, None)], schema)
    found = passengers.survival_features(other, train, ["age", "fare"], ["ticket"]).select("features").collect()
    assert sorted(r.features.toArray().tolist() for r in found) == [[0, 5, 1, 5], [0, 5, 3, 15], [1, 2, 1, 2]]


def test_parts_of_training_rows_do_not_grow_with_the_table(rows):
    few, many = (models.spread_rows(rows.coalesce(1), 600, ["record_id", "_copy"], most) for most in (600, 50))
    assert few.rdd.getNumPartitions() == 1 and many.count() == 600
    assert max(r["count"] for r in many.groupBy(F.spark_partition_id()).count().collect()) < 100
