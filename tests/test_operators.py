"""Operators on small hand-made inputs, including empty, all-NULL, constant and tied columns."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.functions.numeric import round_half_even
from tabprep.functions.text import parse_decimal, strip_whitespace
from tabprep.operators import clean, enrich, evaluate, features, profile, relational, sampling, stats


def _col(df, name):
    return [r[name] for r in df.collect()]


def test_parse_decimal_accepts_only_plain_numbers(spark):
    texts = ["54", " 54 ", "54.0", "-7", "+3", "?", "", "NA", "1d", "1e3", "5 4", " 12 ", None, ".5", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = _col(df.select(parse_decimal(F.col("t")).alias("v")), "v")
    assert got == [54.0, 54.0, 54.0, -7.0, 3.0, None, None, None, None, None, None, 12.0, None, None, None]


def test_strip_whitespace_is_unicode_aware_and_idempotent(spark):
    df = spark.createDataFrame([(" a b\t",), (" x　",), ("   ",), (None,)], "t string")
    once = df.select(strip_whitespace(F.col("t")).alias("t"))
    assert _col(once, "t") == ["a b", "x", "", None]
    assert _col(once.select(strip_whitespace(F.col("t")).alias("t")), "t") == ["a b", "x", "", None]


def test_round_half_even_on_the_binary_product(spark):
    df = spark.createDataFrame([(1.015,), (2.675,), (0.125,), (None,)], "x double")
    got = _col(df.select(round_half_even(F.col("x"), 2).alias("x")), "x")
    assert got == [1.01, 2.68, 0.12, None]
    assert got[:3] == [float(np.rint(v * 100) / 100) for v in (1.015, 2.675, 0.125)]


def test_median_interpolates_and_lower_median_takes_an_element(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (4.0,), (4.0,), (None,)], "x double")
    assert stats.medians(df, ["x"])["x"] == 2.5
    assert stats.medians(df, ["x"], method="element")["x"] == 1.0


def test_exact_quantiles_match_numpy_with_forced_buckets(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.lognormal(2, 1.5, 5000), 1)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    ranked = stats.ranked_values(df, ["x"], buckets=16)
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 0.999, 1.0]
    got = {r["p"]: r["value"] for r in stats.quantiles_from_ranked(ranked, ["x"], probs).collect()}
    for p in probs:
        assert math.isclose(got[p], float(np.quantile(vals, p)), rel_tol=1e-12)


def test_mode_skips_null_and_takes_smallest_tie(spark):
    df = spark.createDataFrame([(3.0, None), (1.0, None), (3.0, None), (1.0, None), (None, None), (None, None)], "a double, b double")
    m = stats.modes(df, ["a", "b"])
    assert m == {"a": 1.0, "b": None}
    filled = clean.impute_mode(df, ["a", "b"])
    assert _col(filled, "a") == [3.0, 1.0, 3.0, 1.0, 1.0, 1.0]
    assert _col(filled, "b") == [None] * 6


def test_fit_statistics_one_pass_matches_single_statistics(spark):
    rows = [(float(i % 7), float(i % 3) if i % 5 else None) for i in range(101)]
    df = spark.createDataFrame(rows, "a double, b double")
    st = stats.fit_statistics(
        df, medians={"a": F.col("a")}, lower_medians={"b": F.col("b")}, modes={"b": F.col("b")}, means={"a": F.col("a")}
    )
    assert st["median"]["a"] == stats.medians(df, ["a"])["a"]
    assert st["lower"]["b"] == stats.medians(df, ["b"], "element")["b"]
    assert st["mode"]["b"] == stats.modes(df, ["b"])["b"]
    assert math.isclose(st["mean"]["a"], sum(r[0] for r in rows) / len(rows))


def test_impute_mean_widens_integers(spark):
    df = spark.createDataFrame([(1,), (4,), (None,)], "x int")
    assert _col(clean.impute_mean(df, ["x"]), "x") == [1.0, 4.0, 2.5]


def test_clip_keeps_null_and_is_idempotent(spark):
    df = spark.createDataFrame([(50.0, -1.0), (120.0, 5.0), (None, None), (100.0, 4.0)], "p double, o double")
    b = {"p": (100.0, None), "o": (0.0, 4.0)}
    once = clean.clip(df, b)
    assert [tuple(r) for r in once.collect()] == [(100.0, 0.0), (120.0, 4.0), (None, None), (100.0, 4.0)]
    assert once.collect() == clean.clip(once, b).collect()


def test_repair_flags_uses_valid_values_only(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (2.0,), (2.0,), (2.0,), (None,)], "f double")
    assert _col(clean.repair_flags(df, ["f"]), "f") == [0.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0]


def test_zscore_filter_skips_constant_columns(spark):
    rows = [(float(i), 1.0) for i in range(30)] + [(1000.0, 1.0)]
    df = spark.createDataFrame(rows, "x double, c double")
    kept = clean.zscore_filter(df, ["x", "c"])
    assert kept.count() == 30


def test_dedup_keep_first_groups_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 2, "late"), ("a", 1, "early"), (None, 5, "n2"), (None, 3, "n1")], "k string, pos int, v string"
    )
    out = {r["k"]: r["v"] for r in clean.dedup_keep_first(df, ["k"], ["pos"]).collect()}
    assert out == {"a": "early", None: "n1"}


def test_band_lookup_rejects_overlaps_and_leaves_gaps_null(spark):
    bands = spark.createDataFrame(
        [(1, 1, 15, 17, 0.1, None), (2, 1, 18, None, 0.2, None)], "band_id int, source int, lo int, hi int, rate double, male_ratio double"
    )
    df = spark.createDataFrame([(16.0,), (17.5,), (40.0,), (None,), (12.0,)], "age double")
    out = enrich.band_lookup(df, "age", bands, 1)
    assert [(r["band_id"], r["rate"]) for r in out.collect()] == [(1, 0.1), (None, None), (2, 0.2), (None, None), (None, None)]
    bad = spark.createDataFrame([(1, 1, 10, 20, 0.1, None), (2, 1, 20, 30, 0.2, None)], bands.schema)
    with pytest.raises(ValueError):
        enrich.load_bands(bad, 1)


def test_keyed_split_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(0, 1003).select(F.col("id").alias("k"), (F.col("id") % 3).alias("g"))
    a = sampling.split_exact(df, 0.1, 7, ["k"], groups=["g"])
    b = sampling.split_exact(df.repartition(13), 0.1, 7, ["k"], groups=["g"])
    ta = {r["k"] for r in a.where("split = 'test'").collect()}
    tb = {r["k"] for r in b.where("split = 'test'").collect()}
    assert ta == tb
    per_class = {r["g"]: r["n"] for r in a.where("split = 'test'").groupBy("g").agg(F.count("*").alias("n")).collect()}
    sizes = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.count("*").alias("n")).collect()}
    assert per_class == {g: math.ceil(c * 0.1) for g, c in sizes.items()}
    other = {r["k"] for r in sampling.split_exact(df, 0.1, 8, ["k"], groups=["g"]).where("split = 'test'").collect()}
    assert other != ta


def test_folds_are_balanced_per_class(spark):
    df = spark.range(0, 203).select(F.col("id").alias("k"), (F.col("id") % 2).alias("g"))
    f = sampling.assign_folds(df, 5, 1, ["k"], groups=["g"])
    sizes = [r["n"] for r in f.groupBy("g", "fold").agg(F.count("*").alias("n")).collect()]
    assert max(sizes) - min(sizes) <= 1


def test_number_copies_keeps_every_row(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, "b")], "id int, v string")
    out = sampling.number_copies(df)
    assert sorted((r["id"], r["_copy"]) for r in out.collect()) == [(1, 1), (1, 2), (1, 3), (2, 1)]


def test_histogram_counts_sum_to_non_null_count(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 1, 2, 9, 10]] + [(None,)], "x double")
    h = profile.histogram(df, ["x"], bins=5)
    rows = sorted(h.collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in rows] == [3, 1, 0, 0, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [r["n"] for r in sorted(profile.histogram(const, ["x"], bins=3).collect(), key=lambda r: r["bin"])] == [2, 0, 0]


def test_auc_matches_pairwise_count_and_curve_is_monotone(spark):
    rng = np.random.default_rng(5)
    scores = np.round(rng.normal(size=300), 1)
    labels = (rng.random(300) < 1 / (1 + np.exp(-2 * scores))).astype(int)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "s double, y int")
    auc = evaluate.roc_auc(df, "y", "s").first()["auc"]
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(auc, brute, rel_tol=1e-12)
    forced = stats.running_totals(df.groupBy("s").agg(F.count("*").alias("c")), "s", ["c"], buckets=8)
    assert all(r["cum_c"] <= r["total_c"] for r in forced.collect())
    curve = sorted((r for r in evaluate.roc_curve(df, "y", "s").collect() if r["threshold"] is not None), key=lambda r: -r["threshold"])
    assert all(a["tpr"] <= b["tpr"] and a["fpr"] <= b["fpr"] for a, b in zip(curve, curve[1:]))
    assert curve[-1]["tpr"] == 1.0 and curve[-1]["fpr"] == 1.0


def test_minmax_invert_undoes_apply(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, c double")
    st = features.minmax_fit(df, ["a", "c"])
    scaled = features.minmax_apply(df, st)
    assert _col(scaled, "a") == [0.0, 1.0, None]
    assert _col(scaled, "c") == [0.0, 0.0, 0.0]
    back = features.minmax_invert(scaled, st)
    assert _col(back, "a") == [1.0, 3.0, None]


def test_standardize_constant_column_gives_zero(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0), (None, None)], "c double, x double")
    out = features.standardize(df, ["c", "x"])
    assert _col(out, "c") == [0.0, 0.0, None]
    assert _col(out, "x") == [-1.0, 1.0, None]


def test_upsert_is_idempotent_and_order_free(spark):
    puts = spark.createDataFrame(
        [("c", "o1", 1, 10), ("c", "o1", 3, 30), ("c", "o1", 2, 20), ("c", "o2", 1, 5)], "cust string, oid string, seq int, q int"
    )
    once = relational.upsert_by_key(puts, ["cust", "oid"], "seq")
    twice = relational.upsert_by_key(puts.unionByName(puts), ["cust", "oid"], "seq")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [("c", "o1", 3, 30), ("c", "o2", 1, 5)]


def test_word_count_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a  b",), ("",), (None,), (" a",)], "value string")
    got = {r["word"]: r["n"] for r in profile.word_count(df).collect()}
    assert got == {"a": 2, "b": 1, "": 3}
    assert sum(got.values()) == 3 + 3


@pytest.mark.parametrize("buckets", [1, 8, 64])
def test_exact_selection_does_not_depend_on_bucket_count(spark, buckets):
    df = spark.range(0, 1003).select(F.col("id").alias("k"), (F.col("id") % 3).alias("g"))
    ref = {r["k"] for r in sampling.split_exact(df, 0.3, 11, ["k"], groups=["g"]).where("split = 'test'").collect()}
    got = {r["k"] for r in sampling.split_exact(df, 0.3, 11, ["k"], groups=["g"], buckets=buckets).where("split = 'test'").collect()}
    assert got == ref
    taken = {r["k"] for r in sampling.take_n(df, 100, 11, ["k"], buckets=buckets).collect()}
    assert taken == {r["k"] for r in sampling.take_n(df, 100, 11, ["k"]).collect()} and len(taken) == 100


def test_enrich_outer_keeps_unmatched_rows_of_both_sides(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id int, k string")
    lookup = spark.createDataFrame([("a", 0.5), ("c", 0.7), (None, 0.9)], "lk string, share double")
    out = sorted((tuple(r) for r in enrich.enrich_outer(df, lookup, "k", "lk").collect()), key=str)
    want = sorted(
        [(1, "a", "a", 0.5), (2, "a", "a", 0.5), (3, "b", None, None), (4, None, None, None), (None, None, "c", 0.7), (None, None, None, 0.9)],
        key=str,
    )
    assert out == want


def test_table_step_replaces_outputs_then_drops_inputs(spark, tmp_path_factory):
    from tabprep.sources import catalog

    base = str(tmp_path_factory.mktemp("tables"))
    src = spark.createDataFrame([(1, 2.0), (2, None)], "id int, x double")
    catalog.replace_table(src, "step_input", f"{base}/step_input")
    metrics = catalog.run_table_step(
        spark,
        ["step_input"],
        lambda t: {"step_output": clean.impute_mean(t["step_input"], ["x"])},
        {"step_output": f"{base}/step_output"},
        drop=["step_input"],
    )
    assert metrics == {"step_output": 2}
    assert sorted(_col(spark.table("step_output"), "x")) == [2.0, 2.0]
    assert not spark.catalog.tableExists("step_input")
    first = catalog.append_table(src, "appended", f"{base}/appended")
    assert first.count() == 2
    assert catalog.append_table(src, "appended", f"{base}/appended").count() == 4


def test_cast_columns_truncates_and_row_ids_are_unique(spark):
    from pyspark.sql.types import DoubleType, FloatType

    df = spark.createDataFrame([(2.9, -2.9, "a"), (float("nan"), 3e12, "b")], "x double, y double, s string")
    out = clean.cast_columns(df, (FloatType, DoubleType), "int")
    assert [tuple(r) for r in out.collect()] == [(2, -2, "a"), (None, None, "b")]
    ids = relational.add_row_id(spark.createDataFrame([(1,), (1,), (1,)], "v int"))
    assert ids.select("row_id").distinct().count() == 3


def test_number_copies_spreads_a_heavily_repeated_row(spark):
    df = spark.range(0, 2500).select(F.lit(7).alias("id"), F.lit("x").alias("v")).unionByName(
        spark.createDataFrame([(8, "y")], "id int, v string")
    )
    out = sampling.number_copies(df, chunk=100)
    copies = sorted(r["_copy"] for r in out.where("id = 7").collect())
    assert copies == list(range(1, 2501))
    assert out.where("id = 8").count() == 1


def test_preprocess_fit_matches_fill_then_standardize(spark):
    rows = [(float(i % 11) if i % 4 else None, float(i * 3 % 7), "s" if i % 3 else None) for i in range(57)]
    df = spark.createDataFrame(rows, "a double, b double, site string")
    fitted = features.preprocess_fit(df, ["a", "b"], ["site"])
    med = stats.medians(df, ["a", "b"])
    filled = df.select(*[F.coalesce(F.col(c), F.lit(med[c])).alias(c) for c in ["a", "b"]])
    direct = features.standardize_fit(filled, ["a", "b"])
    assert fitted["median"] == med
    for c in ["a", "b"]:
        assert math.isclose(fitted["standard"][c][0], direct[c][0], rel_tol=1e-12)
        assert math.isclose(fitted["standard"][c][1], direct[c][1], rel_tol=1e-12)
    assert fitted["vocab"] == {"site": ["missing", "s"]}
    out = features.preprocess_apply(df, fitted, [])
    assert out.columns == ["a", "b", "site_missing", "site_s"]


def test_pairwise_product_stage_saves_and_loads(spark, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel

    from tabprep.plans.passengers import InvalidIndexToMostFrequent

    df = spark.createDataFrame([(1.0, 2.0, "a"), (3.0, None, "b"), (2.0, 5.0, None)], "x double, y double, s string")
    from pyspark.ml.feature import StringIndexer

    stages = [
        StringIndexer(inputCol="s", outputCol="s_idx", stringOrderType="frequencyDesc", handleInvalid="keep"),
        InvalidIndexToMostFrequent(inputCols=["s_idx"]),
        features.PairwiseProduct(inputCols=["x*y"], outputCols=["x_y"]),
    ]
    model = Pipeline(stages=stages).fit(df)
    model.write().overwrite().save(str(tmp_path / "pipe"))
    loaded = PipelineModel.load(str(tmp_path / "pipe"))
    a = sorted(map(tuple, model.transform(df).select("x", "x_y", "s_idx").collect()), key=str)
    b = sorted(map(tuple, loaded.transform(df).select("x", "x_y", "s_idx").collect()), key=str)
    assert a == b
    assert sorted(r[1] for r in a if r[1] is not None) == [2.0, 10.0]
    assert all(r[2] in (0.0, 1.0) for r in a)


def test_band_join_agrees_with_inlined_bands(spark):
    bands = spark.createDataFrame(
        [(1, 1, 15, 17, 0.1, None), (2, 1, 18, 30, 0.2, None), (3, 1, 31, None, 0.3, None), (4, 2, 0, None, 0.9, 1.1)],
        "band_id int, source int, lo int, hi int, rate double, male_ratio double",
    )
    df = spark.createDataFrame([(i, float(a) if a is not None else None) for i, a in enumerate([10, 15, 17.5, 18, 30, 31, 99, None])], "i int, age double")
    inlined = sorted(map(tuple, enrich.band_lookup(df, "age", bands, 1).collect()), key=lambda r: r[0])
    joined = sorted(map(tuple, enrich.band_join(df, "age", bands, 1).select("i", "age", "band_id", "rate").collect()), key=lambda r: r[0])
    assert inlined == joined


def test_rows_without_a_label_are_split_like_a_class(spark):
    from tabprep.operators import sampling

    df = spark.createDataFrame([(k, None if k < 40 else 1) for k in range(100)], "id long, label int")
    folds = sampling.assign_folds(df, 5, 1, ["id"], groups=["label"])
    assert folds.count() == 100
    assert {r["count"] for r in folds.where("label is null").groupBy("fold").count().collect()} == {8}


def test_rates_and_density_without_spread(spark):
    from tabprep.operators import evaluate, profile

    one_class = spark.createDataFrame([(1, 0.2), (1, 0.7)], "label int, score double")
    assert {r.fpr for r in evaluate.roc_curve(one_class, "label", "score").where("threshold is not null").collect()} == {None}
    constant = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert {r.density for r in profile.normal_fit(constant, ["x"], 3).collect()} == {None}


def test_index_by_frequency_of_many_values(spark):
    rows = [(k, f"v{k % 12_000:05d}", None if k % 3 else "x") for k in range(12_500)] + [(-1, None, "y"), (-2, "", None)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    found = features.index_by_frequency_apply(df, features.index_by_frequency_fit(df, ["a", "b"]), ["a", "b"])
    expected = {}
    for k in (1, 2):
        counts = Counter(r[k] for r in rows if r[k] is not None)
        expected[k] = {v: float(n) for n, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))}
    assert {(r.id, r.a_index, r.b_index) for r in found.collect()} == {(i, expected[1].get(a, 0.0), expected[2].get(b, 0.0)) for i, a, b in rows}
    assert found.count() == len(rows)


@pytest.mark.parametrize("broadcast", [10, 100_000])
def test_thousands_of_bands(spark, monkeypatch, broadcast):
    monkeypatch.setattr(enrich, "MAX_BROADCAST_BANDS", broadcast)
    bands = [(k, 1, k * k // 50, (k + 1) ** 2 // 50 - 1 - k % 2, k / 7) for k in range(100, 3000)] + [(3000, 1, 180_000, None, 0.5)]
    table = spark.createDataFrame(bands, "band_id int, source int, lo int, hi int, rate double")
    values = [None, -5, 0, 199, 200, 250_000, *range(150, 190_000, 37)]
    df = spark.createDataFrame([(v,) for v in values], "age int")
    expected = {v: next((b[0] for b in bands if v is not None and b[2] <= v and (b[3] is None or v <= b[3])), None) for v in values}
    found = enrich.band_lookup(df, "age", table, 1).collect()
    assert len(found) == len(values) and {r.age: r.band_id for r in found} == expected
    with pytest.raises(ValueError):
        enrich.band_lookup(df, "age", table.union(spark.createDataFrame([(1, 1, 5000, 5400, 0.1)], table.schema)), 1)


def test_encodings_of_many_categories(spark):
    from pyspark.ml.classification import LogisticRegression

    rows = [(f"v{k % 20_000:05d}" if k % 9 else "v00001", float(k % 2)) for k in range(40_000)] + [(None, 0.0)]
    df = spark.createDataFrame(rows, "c string, label double")
    position = {v: k for k, v in enumerate(sorted({c for c, _ in rows if c}))}
    found = features.label_encode(df, "c").collect()
    assert len(found) == len(rows) and all(r.c_encoded == position.get(r.c) for r in found)
    codes = features.index_by_frequency_fit(df, ["c"])
    vectors = features.one_hot_vectors(df.union(spark.createDataFrame([("new", 1.0)], df.schema)), codes, ["c"])
    sizes = {(r.c in position, r.c_vector.size, r.c_vector.numNonzeros()) for r in vectors.collect()}
    assert sizes == {(True, len(position), 1), (False, len(position), 0)}
    model = LogisticRegression(featuresCol="c_vector", maxIter=5).fit(vectors)
    assert model.summary.accuracy > 0.8


def test_pairs_of_seventy_columns(spark):
    cols = [f"c{k}" for k in range(70)]
    df = spark.createDataFrame([tuple(range(70))], ", ".join(f"{c} int" for c in cols))
    row = features.pairwise_max(features.pairwise_products(df, cols), cols).first()
    assert row["c3_x_c69"] == 207 and row["max_c68_c69"] == 69 and len(row) == 70 + 70 * 71 // 2 + 70 * 69 // 2
