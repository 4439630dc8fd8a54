"""Model jobs checked by held-out accuracy, round trips and interval laws."""

import os

import pytest

from tabprep.plans import heart, heart_models, wine


@pytest.fixture(scope="module")
def mid_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_logistic_regression_beats_the_majority_class(spark, mid_root):
    row = heart_models.heart_logistic_regression_query(spark, mid_root).first()
    assert 0 <= row.majority_share <= row.test_accuracy <= 1
    assert row.test_auc >= 0.7


def test_two_branch_model_round_trip_and_batch_scores(spark, mid_root, tmp_path):
    cleaned = heart.clean_basic(heart.heart_records(spark, mid_root))
    rows, chosen = heart_models.two_branch_training(spark, cleaned, str(tmp_path / "model"))
    assert sum(1 for r in rows if r[2]) == 1 and chosen in ("product", "ratio")
    scored = heart_models.batch_score(str(tmp_path / "model"), cleaned)
    again = heart_models.batch_score(str(tmp_path / "model"), cleaned)
    assert scored.count() == cleaned.count()
    assert scored.exceptAll(again).count() == 0
    assert scored.where("(probability > 0.5) != (prediction = 1)").count() == 0
    acc = scored.join(cleaned.select("record_id", "target").dropDuplicates(["record_id"]), "record_id").selectExpr(
        "avg(CAST(prediction = target AS DOUBLE))"
    ).first()[0]
    share = cleaned.groupBy("target").count().agg({"count": "max"}).first()[0] / cleaned.count()
    assert acc >= share - 0.02


def test_wine_quality_logistic_split_and_accuracy(spark, mid_root):
    n_train, n_test, acc, share = wine.wine_quality_logistic(wine.wine_samples(spark, mid_root))
    kept = wine.clean.drop_missing(wine.wine_samples(spark, mid_root), wine.MEASUREMENTS).count()
    assert n_train + n_test == kept and abs(n_test - 0.2 * kept) <= 1
    assert acc >= share


def test_noise_trials_report_running_intervals(spark, mid_root, tmp_path):
    r = wine.feature_set_contest(spark, wine.wine_samples(spark, mid_root), str(tmp_path))
    assert sum(1 for k in r["accuracy"] if k == r["decision"]) == 1
    trials = sorted(wine.noise_robustness(r["test"], r["model"], r["stats"], r["columns"], trials=5).collect(), key=lambda x: x.trial)
    assert [t.trial for t in trials] == list(range(6))
    assert trials[0].mean_acc is None and all(0 <= t.accuracy <= 1 for t in trials)
    for t in trials[1:]:
        assert t.lo <= t.mean_acc <= t.hi


def test_best_model_has_the_highest_mean_fold_accuracy(spark, root):
    rows = heart_models.heart_select_best_model_query(spark, root).collect()
    assert [r.candidate for r in rows if r.is_best] == [max(rows, key=lambda r: r.score).candidate]
    assert len(rows) == 4 and all(0.5 < r.score <= 1 for r in rows)


def test_records_are_numbered_before_the_split(spark, monkeypatch):
    """The split reads its rows several times, so they must not depend on an aggregate of all records any more."""
    plans, split = [], heart_models.sampling.split_exact

    def noted(rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return split(rows, *args, **kwargs)

    monkeypatch.setattr(heart_models.sampling, "split_exact", noted)
    records = spark.range(100).selectExpr("id AS record_id", "int(id % 2) AS target")
    found = heart_models.stratified_split(records.union(records))
    assert {r["target"]: r["count"] for r in found.where("split = 'test'").groupBy("target").count().collect()} == {0: 10, 1: 10}
    assert found.distinct().count() == 200
    assert len(plans) == 1 and "Aggregate" not in plans[0]
