"""Late arrivals, told at take-off from the schedule and the departure of each flight."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import features, sampling
from tabprep.plans.flights import LATE_MINUTES, flights
from tabprep.sources.tables import cut_lineage

CATEGORIES = ["carrier", "origin", "dest", "tail_num"]
SEED = 42


def _minutes(clock: str) -> Column:
    """Minutes after midnight of a time written as hhmm."""
    return F.floor(F.col(clock) / 100) * 60 + F.col(clock) % 100


def _between(start: str, end: str) -> Column:
    """Minutes from one clock time to another, at most half a day either way."""
    return F.pmod(_minutes(end) - _minutes(start) + F.lit(720), F.lit(1440)) - F.lit(720)


def known_at_take_off() -> dict[str, Column]:
    """Measures of a flight that has just left; delays that were not reported follow from the clock times."""
    return {
        "left_late": F.coalesce("dep_delay", _between("crs_dep_time", "dep_time")),
        "taxied": F.coalesce("taxi_out", _between("dep_time", "wheels_off")),
        "took_off_late": _between("crs_dep_time", "wheels_off"),
        "planned": F.col("crs_elapsed_time"),
        "miles": F.col("distance"),
        "planned_per_mile": F.try_divide("crs_elapsed_time", "distance"),
        "departure": _minutes("crs_dep_time"),
        "month": F.month("fl_date"),
        "weekday": F.weekday("fl_date"),
    }


def flown_once(flown: DataFrame) -> DataFrame:
    """Flights without repeats: rows that differ in ``flight_id`` only are one flight, under the smallest."""
    rest = [c for c in flown.columns if c != "flight_id"]
    return flown.groupBy(*rest).agg(F.min("flight_id").alias("flight_id"))


def late_arrivals(flown: DataFrame, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """Score held-out flights by a logistic regression trained on the others.

    Every category of the training flights has a place of its own in a sparse vector. Unseen and missing
    categories have none set, and missing measures count as the mean of the training flights.
    """
    arrived = flown_once(flown).where(F.col("arr_delay").isNotNull())
    measures = known_at_take_off()
    late = (F.col("arr_delay") >= LATE_MINUTES).cast("int").alias("late")
    known = arrived.select("flight_id", late, *CATEGORIES, *[c.cast("double").alias(name) for name, c in measures.items()])
    # stored first, as the split reads its rows several times and would merge the repeats each time
    known = cut_lineage(known)
    split = cut_lineage(sampling.split_exact(known, test_size, seed, ["flight_id"]))
    train = split.where("split = 'train'")
    scales = features.standardize_fit(train, list(measures))
    scaled = features.standardize_apply(split, scales).fillna(0.0, list(measures))
    coded = features.one_hot_vectors(scaled, cut_lineage(features.index_by_frequency_fit(train, CATEGORIES)), CATEGORIES)
    columns = [*measures, *[f"{c}_vector" for c in CATEGORIES]]
    ready = cut_lineage(VectorAssembler(inputCols=columns, outputCol="features").transform(coded).select("flight_id", "late", "split", "features"))
    # categories are not scaled, so that the penalty keeps rare ones near 0
    learner = LogisticRegression(labelCol="late", regParam=0.001, standardization=False)
    scored = learner.fit(ready.where("split = 'train'")).transform(ready.where("split = 'test'"))
    probability = vector_to_array("probability")[1]
    return scored.select("flight_id", "late", probability.alias("probability"), (probability > 0.5).cast("int").alias("prediction"))


def flight_late_arrival_model_query(spark: SparkSession, root: str) -> DataFrame:
    """Held-out flights with the probability that they arrive late."""
    return late_arrivals(flights(spark, root))
