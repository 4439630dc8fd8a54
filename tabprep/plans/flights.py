"""Flight delay profiling: summaries, quantiles, histograms, box plots, normal fits, QQ points,
correlations, descriptor cardinalities and exact-size samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import profile, sampling, stats
from tabprep.sources import files
from tabprep.sources.tables import cut_lineage, load_table

DELAYS = ["dep_delay", "arr_delay"]
PROBS = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
CORRELATED = ["dep_delay", "arr_delay", "taxi_out", "taxi_in", "air_time", "distance"]
DESCRIPTORS = ["carrier", "tail_num", "flight_num", "origin", "dest", "cancellation_code"]


def flights(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "flights")


def _long(cols) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS x FROM flights WHERE {c} IS NOT NULL" for c in cols)


FLIGHT_DELAY_PROFILE_SQL = f"""
WITH l AS ({_long(DELAYS)})
SELECT column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max,
       (sum(power(x - (SELECT avg(x) FROM l l2 WHERE l2.column_name = l.column_name), 3)) / count(*))
         / power(stddev_pop(x), 3) AS skew
FROM l GROUP BY column_name
"""


def flight_delay_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(flights(spark, root), DELAYS, with_skew=True)


CAUSES = ["carrier", "weather", "nas", "security", "late_aircraft"]
LATE_MINUTES = 15

CARRIER_MONTH_DELAYS_SQL = f"""
WITH f AS (SELECT DISTINCT * EXCLUDE (flight_id) FROM flights)
SELECT carrier, CAST(date_trunc('month', fl_date) AS DATE) AS month, count(*) AS n_flights,
       count(*) FILTER (WHERE cancelled = 1) AS n_cancelled, count(arr_delay) AS n_arrived,
       count(*) FILTER (WHERE arr_delay >= {LATE_MINUTES}) AS n_late,
       CASE WHEN count(arr_delay) > 0 THEN count(*) FILTER (WHERE arr_delay >= {LATE_MINUTES}) / count(arr_delay) END AS late_share,
       {', '.join(f'coalesce(sum({c}_delay), 0.0) AS {c}_minutes' for c in CAUSES)}
FROM f GROUP BY ALL
"""


def carrier_month_delays(flown: DataFrame) -> DataFrame:
    """Flights, cancellations, late arrivals and delay minutes by cause per carrier and month.

    A flight reported again under a new ``flight_id`` counts once.
    """
    late = F.count_if(F.col("arr_delay") >= LATE_MINUTES)
    return (
        flown.drop("flight_id")
        .distinct()
        .groupBy("carrier", F.trunc("fl_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
            F.count("arr_delay").alias("n_arrived"),
            late.alias("n_late"),
            F.try_divide(late.cast("double"), F.count("arr_delay")).alias("late_share"),
            *[F.coalesce(F.sum(f"{c}_delay"), F.lit(0.0)).alias(f"{c}_minutes") for c in CAUSES],
        )
    )


def carrier_month_delays_query(spark: SparkSession, root: str) -> DataFrame:
    return carrier_month_delays(flights(spark, root))


DELAY_QUANTILES_SQL = f"""
WITH l AS ({_long(DELAYS)}),
p AS (SELECT unnest([{', '.join(str(p) for p in PROBS)}]) AS p),
c AS (SELECT column_name, x, cume_dist() OVER (PARTITION BY column_name ORDER BY x) AS cd FROM l)
SELECT column_name, unnest(ps) AS p, 'linear' AS method, unnest(qs) AS value
FROM (SELECT column_name, [{', '.join(str(p) for p in PROBS)}] AS ps,
             quantile_cont(x, [{', '.join(str(p) for p in PROBS)}]) AS qs FROM l GROUP BY column_name)
UNION ALL
SELECT c.column_name, p.p, 'element' AS method, min(c.x) FILTER (WHERE c.cd >= p.p) AS value FROM c, p GROUP BY c.column_name, p.p
"""


def delay_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    """Exact quantiles of both delays by two methods from one ranked-values table."""
    ranked = cut_lineage(stats.ranked_values(flights(spark, root), DELAYS))
    lin = stats.quantiles_from_ranked(ranked, DELAYS, PROBS, "linear").withColumn("method", F.lit("linear"))
    el = stats.quantiles_from_ranked(ranked, DELAYS, PROBS, "element").withColumn("method", F.lit("element"))
    return lin.unionByName(el).select("column_name", "p", "method", "value")


def delay_quantiles_approx_query(spark: SparkSession, root: str, rank_error: float = 0.001) -> DataFrame:
    """Approximate quantiles within a rank error of ``rank_error`` * n (Greenwald-Khanna sketch).

    ``percentile_approx`` with accuracy a has relative rank error 1 / a; the sketch
    merges map-side, so memory stays bounded however large the column.
    """
    f = flights(spark, root)
    accuracy = int(round(1.0 / rank_error)) * 10
    long = stats.stack_columns(f, DELAYS)
    q = long.groupBy("column_name").agg(F.percentile_approx("value", PROBS, accuracy).alias("qs"))
    z = q.select("column_name", F.posexplode("qs").alias("i", "value"))
    probs = spark.createDataFrame(list(enumerate(PROBS)), "i int, p double")
    return z.join(F.broadcast(probs), "i").select("column_name", "p", "value")


def _hist_sql(bins: int) -> str:
    return f"""
WITH l AS ({_long(DELAYS)}),
r AS (SELECT column_name, min(x) AS vmin, (max(x) - min(x)) / {bins} AS width FROM l GROUP BY column_name),
b AS (SELECT l.column_name,
             CASE WHEN r.width > 0 THEN least(CAST(floor((l.x - r.vmin) / r.width) AS INTEGER), {bins - 1}) ELSE 0 END AS bin
      FROM l JOIN r USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY column_name, bin),
g AS (SELECT r.column_name, CAST(s.bin AS INTEGER) AS bin, r.vmin, r.width FROM r, range({bins}) s(bin))
SELECT g.column_name, g.bin, g.vmin + g.bin * g.width AS lo, g.vmin + g.bin * g.width + g.width AS hi, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c USING (column_name, bin)
"""


DELAY_HISTOGRAM_SQL = _hist_sql(50)


def delay_histogram_query(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return profile.histogram(flights(spark, root), DELAYS, bins)


DELAY_BOX_STATS_SQL = f"""
WITH l AS ({_long(DELAYS)}),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM l GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.column_name, f.q1, f.median, f.q3, f.iqr,
       min(l.x) FILTER (WHERE l.x >= f.lf) AS lower_whisker,
       max(l.x) FILTER (WHERE l.x <= f.hf) AS upper_whisker,
       count(*) FILTER (WHERE l.x < f.lf OR l.x > f.hf) AS n_outliers
FROM l JOIN f USING (column_name)
GROUP BY f.column_name, f.q1, f.median, f.q3, f.iqr
"""


def delay_box_stats_query(spark: SparkSession, root: str) -> DataFrame:
    return profile.box_stats(flights(spark, root), DELAYS)


DELAY_NORMAL_FIT_SQL = f"""
WITH l AS ({_long(DELAYS)}),
m AS (SELECT column_name, avg(x) AS mu, stddev_pop(x) AS sigma, min(x) AS vmin, max(x) AS vmax FROM l GROUP BY column_name),
g AS (SELECT m.*, CAST(k.k AS INTEGER) AS k, m.vmin + k.k * (m.vmax - m.vmin) / 99 AS x FROM m, range(100) k(k))
SELECT column_name, k, x, exp(-power(x - mu, 2) / (2 * power(sigma, 2))) / (sigma * sqrt(2 * pi())) AS density, mu, sigma
FROM g
"""


def delay_normal_fit_query(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    return profile.normal_fit(flights(spark, root), DELAYS, points)


def delay_qq_points_query(spark: SparkSession, root: str, k: int = 99) -> DataFrame:
    return profile.qq_points(flights(spark, root), DELAYS, k)


DELAY_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS r FROM flights"
    for a in CORRELATED
    for b in CORRELATED
)


def delay_correlation_query(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation(flights(spark, root), CORRELATED)


DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM flights" for c in DESCRIPTORS
)


def distinct_counts_query(spark: SparkSession, root: str) -> DataFrame:
    found = profile.distinct_counts(flights(spark, root), DESCRIPTORS)
    names = spark.createDataFrame([(c,) for c in DESCRIPTORS], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")
    )


def flights_sample_n_query(spark: SparkSession, root: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, N) flights, uniform without replacement, fixed by the seed."""
    f = flights(spark, root)
    return sampling.take_n(f, n, seed, ["flight_id"]).select(*f.columns)


def sample_export(
    spark: SparkSession, src: str, dest: str, fraction: float = 0.01, seed: int = 42, key: tuple[str, ...] = ("flight_id",)
) -> DataFrame:
    """Read headered CSV with inferred types, keep a seeded Bernoulli sample, write it as CSV.

    The seed and ``key`` decide on each row, however the files are split. Returns the sample read
    back from ``dest``.
    """
    df = files.scan_csv(spark, src, infer=True)
    sample = sampling.sample_fraction(df, fraction, seed, key)
    files.write_csv(sample, dest, header=True, mode="overwrite")
    return files.scan_csv_typed(spark, dest, df.schema, header=True)


def _qq_sql(k: int = 99) -> str:
    from statistics import NormalDist

    nd = NormalDist()
    vals = ", ".join(f"({i}, {i / (k + 1)!r}, {nd.inv_cdf(i / (k + 1))!r})" for i in range(1, k + 1))
    return f"""
WITH l AS ({_long(DELAYS)}),
z AS (SELECT * FROM (VALUES {vals}) t(i, p, z)),
m AS (SELECT column_name, avg(x) AS mean, stddev_samp(x) AS sd, list_sort(list(x)) AS xs, count(*) AS n FROM l GROUP BY column_name),
q AS (SELECT m.*, z.i, z.p, z.z, z.p * (m.n - 1) AS pos, CAST(floor(z.p * (m.n - 1)) AS BIGINT) AS lo FROM m, z)
SELECT column_name, CAST(i AS INTEGER) AS i, p, z,
       CASE WHEN lo + 2 <= n THEN xs[lo + 1] + (xs[lo + 2] - xs[lo + 1]) * (pos - lo) ELSE xs[lo + 1] END AS sample_q,
       mean + sd * z AS line
FROM q
"""


DELAY_QQ_POINTS_SQL = _qq_sql(99)


DELAY_SCATTER_BINS_SQL = f"""
WITH u AS (SELECT dep_delay AS x, arr_delay AS y, carrier FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL),
r AS (SELECT min(x) x0, max(x) x1, min(y) y0, max(y) y1 FROM u),
b AS (SELECT CASE WHEN (x1 - x0) / 20 > 0 THEN least(CAST(floor((x - x0) / ((x1 - x0) / 20)) AS INTEGER), 19) ELSE 0 END AS x_bin,
             CASE WHEN (y1 - y0) / 20 > 0 THEN least(CAST(floor((y - y0) / ((y1 - y0) / 20)) AS INTEGER), 19) ELSE 0 END AS y_bin,
             carrier FROM u, r)
SELECT x_bin, y_bin, carrier, count(*) AS n FROM b GROUP BY x_bin, y_bin, carrier
"""


def delay_scatter_bins_query(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Flights per two-dimensional cell of departure and arrival delay, by carrier."""
    f = flights(spark, root)
    return profile.scatter_bins(f, F.col("dep_delay"), F.col("arr_delay"), "carrier", bins)
