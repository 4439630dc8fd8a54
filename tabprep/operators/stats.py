"""Exact order statistics and column statistics that scale with the data.

Spark's ``percentile``/``median``/``mode`` aggregates merge every distinct value
of a column into one buffer in one task. Here the work is spread instead:

1. Columns are stacked to long form ``(column_name, value)`` and counted per
   distinct value with a partial (map-side) aggregate.
2. Distinct values are cut into range buckets at approximate quantiles, so a
   bucket holds a bounded number of them (the bucket count grows with the
   distinct count); bucket totals form a small table (columns x buckets rows)
   whose running sums give each bucket's offset.
3. A window per (column, bucket) gives each distinct value its position range
   ``[start, end)`` in the sorted column, so any order statistic is a range
   lookup against a tiny table of wanted positions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Range buckets hold about this many distinct values (or rows) each; at most MAX_BUCKETS.
TARGET_BUCKET_VALUES = 100_000
MAX_BUCKETS = 1024


def stack_columns(df: DataFrame, cols: Sequence[str], value_type: str = "double") -> DataFrame:
    """Long form ``(column_name, value)`` of the non-NULL values of ``cols``."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols]
    return (
        df.select(F.explode(F.array(*pairs)).alias("s"))
        .select("s.column_name", "s.value")
        .where(F.col("value").isNotNull())
    )


def value_counts(df: DataFrame, cols: Sequence[str], value_type: str = "double") -> DataFrame:
    """``(column_name, value, cnt)``: one row per distinct non-NULL value of each column."""
    return stack_columns(df, cols, value_type).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def ranked_values(df: DataFrame, cols: Sequence[str], buckets: int | None = None) -> DataFrame:
    """``(column_name, value, cnt, start, end, n)``: sorted position range of each distinct value.

    Rows ``start <= i < end`` (0-based) of the ascending sorted column hold ``value``;
    ``n`` is the column's non-NULL count.
    """
    return ranked_from_counts(value_counts(df, cols), buckets)


def column_counts(ranked: DataFrame) -> DataFrame:
    """``(column_name, n)`` from a ranked-values table."""
    return ranked.groupBy("column_name").agg(F.max("n").alias("n"))


def quantiles_from_ranked(
    ranked: DataFrame, cols: Sequence[str], probs: Sequence[float], method: str = "linear"
) -> DataFrame:
    """``(column_name, p, value)`` for each column of ``ranked`` and each probability.

    ``linear``: the value at position p * (n - 1), linear between neighbours.
    ``element``: the smallest value whose cumulative share of values is at least p.
    ``lower``: the value at position floor(p * (n - 1)) (the lower median for p = 0.5).
    """
    spark = ranked.sparkSession
    # wanted positions: columns x probabilities rows
    wanted = spark.createDataFrame([(c, float(p)) for c in cols for p in probs], "column_name string, p double")
    t = column_counts(ranked).join(F.broadcast(wanted), "column_name").alias("t")
    r = ranked.alias("r")
    if method == "element":
        cond = (
            (F.col("r.column_name") == F.col("t.column_name"))
            & (F.col("r.start").cast("double") / F.col("r.n") < F.col("t.p"))
            & (F.col("r.end").cast("double") / F.col("r.n") >= F.col("t.p"))
        )
        hit = r.join(F.broadcast(t), cond)
        return hit.groupBy(F.col("t.column_name").alias("column_name"), F.col("t.p").alias("p")).agg(
            F.min("r.value").alias("value")
        )
    pos = F.col("t.p") * (F.col("t.n") - F.lit(1))
    lo_i = F.floor(pos)
    hi_i = F.ceil(pos) if method == "linear" else F.floor(pos)
    cond = (F.col("r.column_name") == F.col("t.column_name")) & (
        ((F.col("r.start") <= lo_i) & (lo_i < F.col("r.end"))) | ((F.col("r.start") <= hi_i) & (hi_i < F.col("r.end")))
    )
    hit = r.join(F.broadcast(t), cond)
    agg = hit.groupBy(F.col("t.column_name").alias("column_name"), F.col("t.p").alias("p"), F.col("t.n").alias("n")).agg(
        F.max(F.when((F.col("r.start") <= lo_i) & (lo_i < F.col("r.end")), F.col("r.value"))).alias("v_lo"),
        F.max(F.when((F.col("r.start") <= hi_i) & (hi_i < F.col("r.end")), F.col("r.value"))).alias("v_hi"),
    )
    pos2 = F.col("p") * (F.col("n") - F.lit(1))
    frac = pos2 - F.floor(pos2)
    value = F.when(F.col("v_hi") == F.col("v_lo"), F.col("v_lo")).otherwise(
        F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac
    )
    return agg.select("column_name", "p", value.alias("value"))


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], method: str = "linear"
) -> DataFrame:
    """``(column_name, p, value)``: exact quantiles of each column, NULLs skipped."""
    return quantiles_from_ranked(ranked_values(df, cols), cols, probs, method)


def medians(df: DataFrame, cols: Sequence[str], method: str = "linear") -> dict[str, float | None]:
    """Exact median of each column (a small dict: one number per column)."""
    if not cols:
        return {}
    rows = exact_quantiles(df, cols, [0.5], method).collect()
    out = {c: None for c in cols}
    out.update({r["column_name"]: r["value"] for r in rows})
    return out


def modes_table(df: DataFrame, cols: Sequence[str], value_type: str = "double") -> DataFrame:
    """``(column_name, mode, n)``: most frequent non-NULL value, the smallest on ties.

    Counting is a partial aggregate over (column, value); picking the winner is a
    second aggregate per column, so a value holding most rows never lands in one task.
    """
    vc = value_counts(df, cols, value_type)
    best = vc.groupBy("column_name").agg(
        F.min_by(F.col("value"), F.struct((-F.col("cnt")).alias("neg"), F.col("value"))).alias("mode"),
        F.max("cnt").alias("n"),
    )
    return best


def modes(df: DataFrame, cols: Sequence[str], value_type: str = "double") -> dict:
    """Mode of each column as a dict; all-NULL columns map to None."""
    if not cols:
        return {}
    out = {c: None for c in cols}
    out.update({r["column_name"]: r["mode"] for r in modes_table(df, cols, value_type).collect()})
    return out


def means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Mean of the non-NULL values of each column, in one aggregate."""
    if not cols:
        return {}
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def running_totals(table: DataFrame, order_col: str, sum_cols: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Add inclusive running sums ``cum_<c>`` in ascending ``order_col`` and totals ``total_<c>``.

    ``order_col`` must be unique in ``table`` (for example a table grouped by it).
    Rows are cut into range buckets at approximate quantiles of ``order_col``
    (about ``TARGET_BUCKET_VALUES`` rows each); bucket sums form a small table
    whose running sums give each bucket's offset, and a window per bucket
    finishes the job, so no window sees the whole table.
    """
    if buckets is None:
        rows = table.count()
        buckets = int(min(MAX_BUCKETS, max(1, -(-rows // TARGET_BUCKET_VALUES))))
    if buckets > 1:
        fracs = [i / buckets for i in range(1, buckets)]
        bounds = table.agg(F.percentile_approx(F.col(order_col).cast("double"), fracs, 10 * buckets).alias("_bounds"))
        # a single row of `buckets` doubles
        b = table.withColumn("_one", F.lit(1)).join(F.broadcast(bounds.withColumn("_one", F.lit(1))), "_one").drop("_one")
        b = b.withColumn("_bucket", F.expr(f"size(filter(_bounds, x -> x < cast({order_col} as double)))")).drop("_bounds")
    else:
        b = table.withColumn("_bucket", F.lit(0))
    sums = b.groupBy("_bucket").agg(*[F.sum(c).alias(f"_b_{c}") for c in sum_cols])
    all_rows = Window.partitionBy()
    # at most `buckets` rows
    sums = sums.select(
        "_bucket",
        *[(F.sum(f"_b_{c}").over(all_rows.orderBy("_bucket")) - F.col(f"_b_{c}")).alias(f"_o_{c}") for c in sum_cols],
        *[F.sum(f"_b_{c}").over(all_rows).alias(f"total_{c}") for c in sum_cols],
    )
    local = Window.partitionBy("_bucket").orderBy(order_col)
    b = b.select("*", *[F.sum(c).over(local).alias(f"_l_{c}") for c in sum_cols])
    out = b.join(F.broadcast(sums), "_bucket")
    return out.select(
        *table.columns,
        *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"cum_{c}") for c in sum_cols],
        *[F.col(f"total_{c}") for c in sum_cols],
    )


def value_counts_of(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """``(column_name, value, cnt)`` for named DOUBLE expressions, from one scan of ``df``."""
    pairs = [F.struct(F.lit(n).alias("column_name"), e.cast("double").alias("value")) for n, e in exprs.items()]
    long = df.select(F.explode(F.array(*pairs)).alias("s")).select("s.column_name", "s.value")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def ranked_from_counts(vc: DataFrame, buckets: int | None = None) -> DataFrame:
    """Sorted position ranges ``(column_name, value, cnt, start, end, n)`` from per-value counts.

    Distinct values are cut into range buckets at approximate quantiles so that a
    window sorts at most about ``TARGET_BUCKET_VALUES`` values; the number of
    buckets follows the largest column's distinct count (one small job), and a
    column small enough for one bucket skips the cut altogether.
    """
    if buckets is None:
        most = vc.groupBy("column_name").count().agg(F.max("count")).first()[0] or 0
        buckets = int(min(MAX_BUCKETS, max(1, -(-most // TARGET_BUCKET_VALUES))))
    if buckets > 1:
        fracs = [i / buckets for i in range(1, buckets)]
        bounds = vc.groupBy("column_name").agg(F.percentile_approx("value", fracs, 10 * buckets).alias("bounds"))
        # one row per column holding `buckets` doubles: a size bound independent of the data
        b = vc.join(F.broadcast(bounds), "column_name").select(
            "column_name", "value", "cnt", F.expr("size(filter(bounds, x -> x < value))").alias("bucket")
        )
    else:
        b = vc.select("column_name", "value", "cnt", F.lit(0).alias("bucket"))
    totals = b.groupBy("column_name", "bucket").agg(F.sum("cnt").alias("bcnt"))
    per_col = Window.partitionBy("column_name")
    # at most columns x buckets rows
    totals = totals.select(
        "column_name",
        "bucket",
        (F.sum("bcnt").over(per_col.orderBy("bucket")) - F.col("bcnt")).alias("offset"),
        F.sum("bcnt").over(per_col).alias("n"),
    )
    b = b.withColumn("local_end", F.sum("cnt").over(Window.partitionBy("column_name", "bucket").orderBy("value")))
    r = b.join(F.broadcast(totals), ["column_name", "bucket"])
    return r.select(
        "column_name",
        "value",
        "cnt",
        (F.col("offset") + F.col("local_end") - F.col("cnt")).alias("start"),
        (F.col("offset") + F.col("local_end")).alias("end"),
        "n",
    )


def fit_statistics_from_counts(vc: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Interpolated medians of ``cols`` from a per-value count table (a small follow-up job)."""
    if not cols:
        return {}
    sub = vc.where(F.col("column_name").isin(*cols))
    most = sub.groupBy("column_name").count().agg(F.max("count")).first()[0] or 0
    buckets = int(min(MAX_BUCKETS, max(1, -(-most // TARGET_BUCKET_VALUES))))
    out = {c: None for c in cols}
    for r in quantiles_from_ranked(ranked_from_counts(sub, buckets), list(cols), [0.5], "linear").collect():
        out[r["column_name"]] = r["value"]
    return out


def fit_statistics(
    df: DataFrame,
    medians: Mapping[str, Column] | None = None,
    lower_medians: Mapping[str, Column] | None = None,
    modes: Mapping[str, Column] | None = None,
    means: Mapping[str, Column] | None = None,
) -> dict[str, dict[str, float | None]]:
    """Several column statistics from one pass over ``df``.

    Every requested statistic is derived from one table of per-value counts
    (a partial aggregate over the stacked expressions): means as count-weighted
    sums, modes as the most frequent value (smallest on ties), medians from the
    values' sorted position ranges. The count table holds distinct values only
    and is kept for the few small follow-up jobs.
    """
    groups = {"median": medians or {}, "lower": lower_medians or {}, "mode": modes or {}, "mean": means or {}}
    exprs = {f"{kind}:{name}": e for kind, g in groups.items() for name, e in g.items()}
    out: dict[str, dict[str, float | None]] = {kind: {name: None for name in g} for kind, g in groups.items()}
    if not exprs:
        return out
    vc = value_counts_of(df, exprs).persist()
    try:
        summary = vc.groupBy("column_name").agg(
            F.min_by(F.col("value"), F.struct((-F.col("cnt")).alias("neg"), F.col("value"))).alias("mode"),
            (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
            F.count(F.lit(1)).alias("distinct"),
        )
        most = 0
        for r in summary.collect():
            kind, name = r["column_name"].split(":", 1)
            if kind in ("mode", "mean"):
                out[kind][name] = r[kind]
            else:
                most = max(most, r["distinct"])
        ordered = {f"{k}:{n}" for k in ("median", "lower") for n in groups[k]}
        if ordered:
            buckets = int(min(MAX_BUCKETS, max(1, -(-most // TARGET_BUCKET_VALUES))))
            ranked = ranked_from_counts(vc.where(F.col("column_name").isin(*sorted(ordered))), buckets)
            lin = [f"median:{n}" for n in groups["median"]]
            low = [f"lower:{n}" for n in groups["lower"]]
            parts = []
            if lin:
                parts.append(quantiles_from_ranked(ranked, lin, [0.5], "linear"))
            if low:
                parts.append(quantiles_from_ranked(ranked, low, [0.5], "element"))
            res = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
            for r in res.collect():
                kind, name = r["column_name"].split(":", 1)
                out[kind][name] = r["value"]
    finally:
        vc.unpersist()
    return out
