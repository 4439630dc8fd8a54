"""Profiling: group means, class balance, audits, summaries and the tables behind charts.

Every statistic is a distributed aggregate; charts are never drawn, only the
numbers behind them are computed. Per-column work runs on a stacked long form
``(column_name, value)`` so that many columns share one scan and one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabprep.functions.numeric import nan_to_null
from tabprep.operators import stats
from tabprep.sources.tables import cut_lineage


def group_mean(df: DataFrame, by: str, col: str, key=None) -> DataFrame:
    """``(by, n, average_<col>)``: rows per group and the mean of non-NULL, non-NaN values."""
    k = F.col(by) if key is None else key(F.col(by))
    return df.groupBy(k.alias(by)).agg(
        F.count(F.lit(1)).alias("n"), F.avg(nan_to_null(F.col(col).cast("double"))).alias(f"average_{col}")
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """``(label, n, share)``; the share divides by the total of the (tiny) per-class table."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(label, "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, n_distinct)``: exact count of distinct non-NULL values per column."""
    vc = stats.value_counts(df, cols, "string")
    return vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))


def _unpivot_row(df_one_row: DataFrame, cols: Sequence[str], name: str, value: str) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in cols]
    return df_one_row.select(F.inline(F.array(*pairs)))


def missing_counts(df: DataFrame) -> DataFrame:
    """``(column_name, n_missing)`` in table order: NULL, or NaN in float columns."""
    aggs = []
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (FloatType, DoubleType)):
            miss = miss | F.isnan(F.col(f.name))
        aggs.append(F.count_if(miss).alias(f.name))
    return _unpivot_row(df.agg(*aggs), df.columns, "column_name", "n_missing")


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """``(table_name, n_rows, n_columns)`` for one table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
    )


def counted(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per-value counts of ``cols`` (one scan), materialized in the shared checkpoint folder.

    Profiles derive several statistics from this table, which holds only
    distinct values, instead of reading the columns once per statistic.
    """
    return cut_lineage(stats.value_counts(df, cols))


def _moments(vc: DataFrame) -> DataFrame:
    """n, mean, sample sd, min, max and population skewness per column, from per-value counts."""
    m1 = vc.groupBy("column_name").agg(
        F.sum("cnt").alias("n"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    # one row per column
    dev = vc.join(F.broadcast(m1.select("column_name", "mean")), "column_name").select(
        "column_name", "cnt", (F.col("value") - F.col("mean")).alias("d")
    )
    m2 = dev.groupBy("column_name").agg(
        F.sum(F.col("cnt") * F.col("d") * F.col("d")).alias("s2"),
        F.sum(F.col("cnt") * F.pow(F.col("d"), 3)).alias("s3"),
    )
    out = m1.join(m2, "column_name")
    n = F.col("n").cast("double")
    return out.select(
        "column_name",
        "n",
        "mean",
        F.when(F.col("n") > 1, F.sqrt(F.col("s2") / (n - 1))).alias("sd"),
        "min",
        "max",
        F.when(F.col("s2") > 0, (F.col("s3") / n) / F.pow(F.col("s2") / n, 1.5)).alias("skew"),
        F.sqrt(F.col("s2") / n).alias("sd_pop"),
    )


def _quartiles(vc: DataFrame, cols: Sequence[str]) -> DataFrame:
    q = stats.quantiles_from_ranked(stats.ranked_from_counts(vc), cols, [0.25, 0.5, 0.75])
    return q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )


def describe(df: DataFrame, cols: Sequence[str], with_skew: bool = False) -> DataFrame:
    """Count, mean, sample sd, min, interpolated quartiles and max per column (one scan)."""
    vc = counted(df, cols)
    m = _moments(vc)
    qw = _quartiles(vc, cols)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    out = names.join(m, "column_name", "left").join(qw, "column_name", "left")
    fields = ["column_name", F.coalesce("n", F.lit(0)).alias("n"), "mean", "sd", "min", "q1", "median", "q3", "max"]
    if with_skew:
        fields.append("skew")
    return out.orderBy("_pos").select(*fields)


def bin_index(value, vmin, width, bins: int):
    """Equal-width bin of a value; the maximum falls in the last bin, width 0 puts all in bin 0."""
    return F.when(width > 0, F.least(F.floor((value - vmin) / width).cast("int"), F.lit(bins - 1))).otherwise(F.lit(0))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 50) -> DataFrame:
    """``(column_name, bin, lo, hi, n)`` for bins 0..bins-1 over [min, max]; empty bins kept (one scan)."""
    vc = counted(df, cols)
    rng = vc.groupBy("column_name").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    rng = rng.withColumn("width", (F.col("vmax") - F.col("vmin")) / F.lit(bins))
    # one row per column: a broadcast whose size does not grow with the data
    b = vc.join(F.broadcast(rng.select("column_name", "vmin", "width")), "column_name")
    counts = b.groupBy("column_name", bin_index(F.col("value"), F.col("vmin"), F.col("width"), bins).alias("bin")).agg(
        F.sum("cnt").alias("n")
    )
    grid = rng.select("column_name", "vmin", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lo = F.col("vmin") + F.col("bin") * F.col("width")
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", lo.alias("lo"), (lo + F.col("width")).alias("hi"), F.coalesce("n", F.lit(0)).alias("n")
    )


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values within 1.5 IQR, and the outlier count (one scan)."""
    vc = counted(df, cols)
    qw = _quartiles(vc, cols).withColumn("iqr", F.col("q3") - F.col("q1"))
    qw = qw.withColumn("lf", F.col("q1") - F.lit(1.5) * F.col("iqr")).withColumn(
        "hf", F.col("q3") + F.lit(1.5) * F.col("iqr")
    )
    # one row per column
    b = vc.join(F.broadcast(qw.select("column_name", "lf", "hf")), "column_name")
    w = b.groupBy("column_name").agg(
        F.min(F.when(F.col("value") >= F.col("lf"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("hf"), F.col("value"))).alias("upper_whisker"),
        F.sum(F.when((F.col("value") < F.col("lf")) | (F.col("value") > F.col("hf")), F.col("cnt")).otherwise(0)).alias(
            "n_outliers"
        ),
    )
    return qw.join(w, "column_name").select(
        "column_name", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers"
    )


def normal_fit(df: DataFrame, cols: Sequence[str], points: int = 100) -> DataFrame:
    """Mean, population sd and the normal density on an even grid from min to max.

    A constant column has no density (NULL).
    """
    m = stats.stack_columns(df, cols).groupBy("column_name").agg(
        F.avg("value").alias("mu"), F.stddev_pop("value").alias("sigma"), F.min("value").alias("vmin"), F.max("value").alias("vmax")
    )
    g = m.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    step = (F.col("vmax") - F.col("vmin")) / F.lit(points - 1) if points > 1 else F.lit(0.0)
    x = F.col("vmin") + F.col("k") * step
    z = F.try_divide(x - F.col("mu"), F.col("sigma"))
    dens = F.try_divide(F.exp(-z * z / 2), F.col("sigma") * F.lit(math.sqrt(2 * math.pi)))
    return g.select("column_name", "k", x.alias("x"), dens.alias("density"), "mu", "sigma")


def qq_points(df: DataFrame, cols: Sequence[str], k: int = 99) -> DataFrame:
    """Sample quantiles against standard normal quantiles at p = i / (k + 1), with the line mean + sd * z."""
    ps = [i / (k + 1) for i in range(1, k + 1)]
    nd = NormalDist()
    spark = df.sparkSession
    zt = spark.createDataFrame([(i, p, nd.inv_cdf(p)) for i, p in zip(range(1, k + 1), ps)], "i int, p double, z double")
    vc = counted(df, cols)
    q = stats.quantiles_from_ranked(stats.ranked_from_counts(vc), cols, ps)
    m = _moments(vc).select("column_name", "mean", "sd")
    out = q.join(F.broadcast(zt), "p").join(F.broadcast(m), "column_name")
    return out.select(
        "column_name", "i", "p", "z", F.col("value").alias("sample_q"), (F.col("mean") + F.col("sd") * F.col("z")).alias("line")
    )


def scatter_bins(df: DataFrame, x, y, hue: str, bins: int = 20) -> DataFrame:
    """Counts per non-empty 2-D equal-width cell of (x, y) and class ``hue``."""
    d = df.select(x.alias("_x"), y.alias("_y"), F.col(hue).alias(hue)).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull()
    )
    r = d.agg(F.min("_x").alias("x0"), F.max("_x").alias("x1"), F.min("_y").alias("y0"), F.max("_y").alias("y1")).first()
    if r["x0"] is None:
        return d.select(F.lit(0).alias("x_bin"), F.lit(0).alias("y_bin"), F.col(hue), F.lit(0).cast("long").alias("n")).limit(0)
    wx = (r["x1"] - r["x0"]) / bins
    wy = (r["y1"] - r["y0"]) / bins
    xb = bin_index(F.col("_x"), F.lit(r["x0"]), F.lit(wx), bins)
    yb = bin_index(F.col("_y"), F.lit(r["y0"]), F.lit(wy), bins)
    return d.groupBy(xb.alias("x_bin"), yb.alias("y_bin"), F.col(hue)).agg(F.count(F.lit(1)).alias("n"))


def correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair, diagonal included, in one aggregate.

    Each unordered pair is aggregated once and emitted in both orders.
    """
    aggs, structs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            k = len(aggs) // 2
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs.append(F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r{k}"))
            aggs.append(F.count_if(both).alias(f"n{k}"))
            for x, y in {(a, b), (b, a)}:
                structs.append(
                    F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), F.col(f"n{k}").alias("n"), nan_to_null(F.col(f"r{k}")).alias("r"))
                )
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """``(word, n)``: tokens from splitting each non-NULL line at every single space.

    Case, punctuation and empty tokens (from repeated, leading or trailing
    spaces) are kept; counting is a partial aggregate, so frequent words combine
    map-side.
    """
    tokens = df.where(F.col(col).isNotNull()).select(F.explode(F.split(F.col(col), " ", -1)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def format_word_lines(counts: DataFrame) -> DataFrame:
    """One text line per word: ``('word', n)``."""
    return counts.select(F.format_string("('%s', %d)", F.col("word"), F.col("n")).alias("value"))
