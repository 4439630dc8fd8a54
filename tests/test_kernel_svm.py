"""Kernel machines: as good a fit as a linear machine on stored features, without storing them."""

import numpy as np
from pyspark.sql import functions as F

from tabprep.operators import kernel_svm, models


def test_fit_is_as_good_as_on_stored_features(spark):
    rows = spark.range(0, 1500, 1, 5).select(F.col("id"), F.randn(1).alias("a"), F.randn(2).alias("b"))
    rows = rows.withColumn("label", (F.col("a") ** 2 + F.col("b") ** 2 < 1.4).cast("double")).localCheckpoint()
    stored = models.random_fourier_features(rows, ["a", "b"], 60, 0.5, 3).localCheckpoint()
    linear, expected = models.fit_score("linear_svm", {"C": 1.0}, stored, stored)
    machine = kernel_svm.fit_kernel_svm(rows, ["a", "b"], kernel_svm.FourierMap.draw(2, 60, 0.5, 3), 1 / 1500, 1500)
    assert machine.losses[0] == 1 and machine.losses[-1] <= 1.01 * linear.summary().objectiveHistory[-1]
    found, wanted = models.metrics(machine.scored(rows)), models.metrics(expected)
    assert found["accuracy"] >= wanted["accuracy"] - 0.01 and found["auc"] >= wanted["auc"] - 0.01 and found["accuracy"] > 0.9


def test_blocks_hold_features_not_their_map(spark):
    rows = spark.range(0, 5000, 1, 2).select((F.col("id") / 5000).alias("a"), (F.col("id") % 2).cast("double").alias("label"))
    blocks = kernel_svm._blocks(rows, ["a"], "label").collect()
    assert sum(len(b.x) for b in blocks) == sum(len(b.y) for b in blocks) == 4 * 5000
    assert max(len(b.y) for b in blocks) <= 4 * kernel_svm.BLOCK_ROWS
    assert sum(np.frombuffer(b.y, dtype="<f4").sum() for b in blocks) == 0
