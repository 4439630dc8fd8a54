"""Late arrivals: the held-out part, unseen values, and how well late flights are told from others."""

import os

import pytest
from pyspark.sql import functions as F

from tabprep.operators import evaluate
from tabprep.plans import flight_models


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_held_out_flights_are_told_apart(spark, folder):
    flown = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "flights.parquet"))
    scored = flight_models.flight_late_arrival_model_query(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).cache()
    once = flown.groupBy(*[c for c in flown.columns if c != "flight_id"]).agg(F.min("flight_id").alias("flight_id")).where("arr_delay is not null")
    assert scored.count() == -(-once.count() // 5)
    joined = scored.join(once, "flight_id")
    assert joined.count() == scored.select("flight_id").distinct().count() == scored.count()
    assert joined.where((F.col("late") == 1) != (F.col("arr_delay") >= 15)).count() == 0
    assert scored.where("probability between 0 and 1 and prediction = int(probability > 0.5)").count() == scored.count()
    assert evaluate.roc_auc_value(scored, "late", "probability") >= 0.9


def test_repeats_are_merged_before_the_split(spark, monkeypatch):
    """The split reads its rows several times, so they must not depend on an aggregate of all flights any more."""
    flown = spark.range(300).selectExpr(
        "id AS flight_id", "date'2024-01-01' + int(id % 90) AS fl_date", "concat('C', id % 3) AS carrier", "concat('A', id % 5) AS origin",
        "concat('B', id % 7) AS dest", "concat('T', id % 11) AS tail_num", "900L AS crs_dep_time", "900 + id % 40 AS dep_time",
        "double(id % 40) AS dep_delay", "10.0D AS taxi_out", "910 + id % 40 AS wheels_off", "double(60 + id % 50) AS crs_elapsed_time",
        "double(300 + id % 50) AS distance", "double(id % 40 - 5) AS arr_delay",
    )
    plans, split = [], flight_models.sampling.split_exact

    def noted(rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return split(rows, *args, **kwargs)

    monkeypatch.setattr(flight_models.sampling, "split_exact", noted)
    repeated = flown.union(flown.withColumn("flight_id", F.col("flight_id") + 1000))
    scored = flight_models.late_arrivals(repeated)
    assert scored.count() == 60 and scored.where("flight_id >= 1000").count() == 0
    assert len(plans) == 1 and "Aggregate" not in plans[0]
