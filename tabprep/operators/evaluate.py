"""Model evaluation: accuracy, ROC curve and AUC, model selection rules.

ROC work is a partial aggregate per distinct score followed by distributed
running sums (``stats.running_totals``), so it scales with the number of
distinct scores rather than collecting them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.operators import stats


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row ``(n, accuracy)``: share of rows whose prediction equals the label."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def accuracy_value(df: DataFrame, label: str, prediction: str) -> float | None:
    return accuracy(df, label, prediction).first()["accuracy"]


def _score_table(df: DataFrame, label: str, score: str) -> DataFrame:
    pos = (F.col(label) == 1).cast("long")
    return (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(score).cast("double").alias("score"))
        .agg(F.sum(pos).alias("pos"), F.sum(1 - pos).alias("neg"))
    )


def roc_points(df: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct score t: ``(score, pos, neg, pos_ge, neg_ge, n_pos, n_neg)`` with counts of rows scoring >= t."""
    t = stats.running_totals(_score_table(df, label, score), "score", ["pos", "neg"])
    return t.select(
        "score",
        "pos",
        "neg",
        (F.col("total_pos") - F.col("cum_pos") + F.col("pos")).alias("pos_ge"),
        (F.col("total_neg") - F.col("cum_neg") + F.col("neg")).alias("neg_ge"),
        F.col("total_pos").alias("n_pos"),
        F.col("total_neg").alias("n_neg"),
    )


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """``(threshold, fpr, tpr)``: one point per distinct score plus the (NULL, 0, 0) start.

    The rate of a class that does not occur is NULL.
    """
    p = roc_points(df, label, score)
    pts = p.select(
        F.col("score").alias("threshold"),
        F.try_divide("neg_ge", "n_neg").alias("fpr"),
        F.try_divide("pos_ge", "n_pos").alias("tpr"),
    )
    start = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return pts.unionByName(start)


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row ``(n_pos, n_neg, auc)``: P(score_pos > score_neg) with ties counted half."""
    p = roc_points(df, label, score)
    neg_below = F.col("n_neg") - F.col("neg_ge")
    contrib = F.col("pos") * (neg_below + F.lit(0.5) * F.col("neg"))
    row = p.agg(
        F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"), F.sum(contrib.cast("double")).alias("num")
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("num") / (F.col("n_pos") * F.col("n_neg")).cast("double"))
    return row.select(
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
        auc.alias("auc"),
    )


def roc_auc_value(df: DataFrame, label: str, score: str) -> float | None:
    return roc_auc(df, label, score).first()["auc"]


def select_best(candidates: DataFrame, name: str = "candidate", position: str = "position", score: str = "score") -> DataFrame:
    """Flag the highest score, the greater position winning ties; NULL scores never win."""
    best = candidates.where(F.col(score).isNotNull()).agg(
        F.max_by(F.col(name), F.struct(F.col(score), F.col(position))).alias("_best")
    )
    b = best.first()["_best"]
    return candidates.select(
        F.col(name).alias("candidate"),
        F.col(score).cast("double").alias("score"),
        (F.lit(b).isNotNull() & (F.col(name) == F.lit(b))).alias("is_best"),
    )


def champion_challenger(acc: Mapping[str, float], champion: str = "base", tol: float = 0.01) -> tuple[str, float, float]:
    """Keep the champion if the best challenger trails it by more than ``tol``.

    Otherwise 'max' wins when strictly better than 'product', else 'product'.
    Returns (decision, base accuracy, best challenger accuracy).
    """
    base = acc[champion]
    challenger = max(acc["max"], acc["product"])
    if challenger < base - tol:
        decision = champion
    elif acc["max"] > acc["product"]:
        decision = "max"
    else:
        decision = "product"
    return decision, base, challenger


def running_interval(trials: DataFrame, z: float = 1.96) -> DataFrame:
    """Running mean, standard error (population sd / sqrt t) and interval over trials 1..t.

    ``trials`` has one row per trial (a bounded table), so the un-partitioned
    window runs over at most the number of trials.
    """
    w = Window.orderBy("trial").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    real = F.col("trial") >= 1
    acc = F.when(real, F.col("accuracy"))
    t = F.count(acc).over(w)
    mean = F.avg(acc).over(w)
    sd = F.stddev_pop(acc).over(w)
    se = sd / F.sqrt(t)
    out = trials.select(
        "trial",
        "accuracy",
        F.when(real, mean).alias("mean_acc"),
        F.when(real, se).alias("se"),
    )
    return out.select(
        "trial", "accuracy", "mean_acc", "se",
        (F.col("mean_acc") - F.lit(z) * F.col("se")).alias("lo"),
        (F.col("mean_acc") + F.lit(z) * F.col("se")).alias("hi"),
    )
