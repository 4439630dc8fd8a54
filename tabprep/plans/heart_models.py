"""Heart-disease classifiers: stratified splits, sampling, table loads, training, tuning, selection
and batch scoring.

Every model-facing job starts from a cleaning recipe, splits with the keyed
uniform (so the split is independent of partitioning), fits all fill and
scaling statistics on training rows only and materializes the prepared
training rows before iterative fitting.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import Imputer, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.text import parse_decimal
from tabprep.operators import enrich, evaluate, features, forests, kernel_svm, models, sampling, stats
from tabprep.plans import heart
from tabprep.sources import catalog, files
from tabprep.sources.tables import cut_lineage, load_table, work_dir

SEED = 42
KEY = ["record_id", "_copy"]
MODEL_ROW = "model string, params string, test_accuracy double, test_auc double, majority_share double"


# ---- splits and samples -----------------------------------------------------------


def stratified_split(df: DataFrame, test_size: float = 0.1, seed: int = SEED, label: str = "target") -> DataFrame:
    """Number repeated records, then take exactly ceil(c * test_size) test rows per class.

    The numbered records are stored, as the split reads them several times.
    """
    return sampling.split_exact(cut_lineage(sampling.number_copies(df)), test_size, seed, KEY, groups=[label])


def heart_split_stratified_query(spark: SparkSession, root: str) -> DataFrame:
    return stratified_split(heart.heart_records(spark, root)).select("record_id", "target", "split")


def _copies_sql() -> str:
    cols = ", ".join(heart.HEART_COLUMNS)
    return f"SELECT *, row_number() OVER (PARTITION BY {cols}) AS _copy FROM heart_records"


def _u_sql(seed: int) -> str:
    from tabprep.plans.passengers import uniform_sql

    return uniform_sql(seed, "CAST(record_id AS VARCHAR) || ':' || CAST(_copy AS VARCHAR)")


HEART_SPLIT_STRATIFIED_SQL = f"""
WITH c AS ({_copies_sql()}),
u AS (SELECT *, {_u_sql(SEED)} AS u, CAST(record_id AS VARCHAR) || ':' || CAST(_copy AS VARCHAR) AS k FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY u, k) - 1 AS rk, count(*) OVER (PARTITION BY target) AS n FROM u)
SELECT record_id, target, CASE WHEN rk < ceil(n * 0.1) THEN 'test' ELSE 'train' END AS split FROM r
"""

CLASS_FRACTIONS = {0: 0.9, 1: 0.9}


def sample_by_class(df: DataFrame, fractions=None, seed: int = SEED) -> DataFrame:
    fractions = CLASS_FRACTIONS if fractions is None else fractions
    numbered = sampling.number_copies(df)
    return sampling.sample_by_class(numbered, "target", fractions, seed, KEY).drop("_copy")


def heart_sample_by_class_query(spark: SparkSession, root: str) -> DataFrame:
    h = heart.heart_records(spark, root)
    return sample_by_class(h).select(*h.columns)


HEART_SAMPLE_BY_CLASS_SQL = f"""
WITH c AS ({_copies_sql()})
SELECT {', '.join(heart.HEART_COLUMNS)} FROM c
WHERE {_u_sql(SEED)} < CASE target WHEN 0 THEN 0.9 WHEN 1 THEN 0.9 ELSE 0.0 END
"""


def except_rows_test_set_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records equal to no row of a class-stratified Bernoulli training sample."""
    h = heart.heart_records(spark, root)
    return sampling.except_rows(h, sample_by_class(h).select(*h.columns))


EXCEPT_ROWS_TEST_SET_SQL = f"SELECT * FROM heart_records EXCEPT ({HEART_SAMPLE_BY_CLASS_SQL})"


def heart_records_load_query(spark: SparkSession, root: str) -> DataFrame:
    """Create the records table when absent (integer and real types) and append every row."""
    base = work_dir(spark, "heart-load")
    name = "heart_records_" + base.rsplit("-", 1)[-1]
    return catalog.append_table(heart.heart_records(spark, root), name, f"{base}/{name}")


HEART_RECORDS_LOAD_SQL = "SELECT * FROM heart_records"


EXPORT_MEASURES = ["ekgmo", "ekgday", "ekgyr", "restecg", "thalrest", "met"]


def exported_records(exports: DataFrame) -> DataFrame:
    """Typed records of the clinics' CSV exports; notes stay text as delivered."""
    text = files.csv_text_records(exports, "content", ["record_id", *EXPORT_MEASURES, "note"])
    return text.select(
        F.col("record_id").try_cast("bigint").alias("record_id"), *[parse_decimal(F.col(c)).alias(c) for c in EXPORT_MEASURES], "note"
    )


def heart_exports_load_query(spark: SparkSession, root: str) -> DataFrame:
    """Create the export table when absent and append the records of every file."""
    base = work_dir(spark, "heart-exports")
    name = "heart_exports_" + base.rsplit("-", 1)[-1]
    return catalog.append_table(exported_records(load_table(spark, root, "heart_exports")), name, f"{base}/{name}")


def ecg_results(exports: DataFrame) -> DataFrame:
    """Distinct ECG results of the clinics' exports, with the day as a date; NULL where no such day exists."""
    parts = [F.col(c).try_cast("int") for c in ("ekgyr", "ekgmo", "ekgday")]
    whole = [F.when(part == F.col(c), F.lpad(part.cast("string"), n, "0")) for part, c, n in zip(parts, ("ekgyr", "ekgmo", "ekgday"), (4, 2, 2))]
    day = F.concat(whole[0], F.lit("-"), whole[1], F.lit("-"), whole[2]).try_cast("date")
    return exported_records(exports).distinct().select("record_id", day.alias("ekg_date"), "restecg", "thalrest", "met", "note")


def heart_ecg_join_query(spark: SparkSession, root: str) -> DataFrame:
    """Every heart record with each of its ECG results, or with NULLs if it has none.

    Repeated records and results are removed first. Both tables are then stored by record, which
    also serves later joins of the study.
    """
    base = work_dir(spark, "heart-study")
    run, buckets = base.rsplit("-", 1)[-1], int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = {"records": heart.heart_records(spark, root).distinct(), "ecgs": ecg_results(load_table(spark, root, "heart_exports"))}
    stored = {name: catalog.store_by_key(df, f"study_{name}_{run}", f"{base}/{name}", "record_id", buckets) for name, df in parts.items()}
    return enrich.attach_features(stored["records"], stored["ecgs"], ["record_id"], keep_all=True)


def heart_clean_basic_to_table_query(spark: SparkSession, root: str) -> DataFrame:
    """First cleaning recipe, written to a relational table that it replaces."""
    cleaned = heart.clean_basic(heart.heart_records(spark, root))
    base = work_dir(spark, "heart-clean")
    name = "heart_clean_" + base.rsplit("-", 1)[-1]
    catalog.replace_table(cleaned, name, f"{base}/{name}")
    return spark.table(name)


def heart_clean_clamp_to_csv_query(spark: SparkSession, root: str) -> DataFrame:
    """Third cleaning recipe, written as headered CSV replacing the folder, read back typed."""
    cleaned = heart.clean_clamp(heart.heart_records(spark, root), load_table(spark, root, "rate_bands"))
    path = work_dir(spark, "heart-clamp") + "/heart_clean_clamp_csv"
    files.write_csv(cleaned, path, header=True, mode="overwrite")
    return files.scan_csv_typed(spark, path, cleaned.schema, header=True)


def _clamp_sql() -> str:
    h = heart
    fl = ", ".join(
        f"CASE WHEN {c} IS NULL OR {c} > 1 THEN (CASE WHEN (SELECT count(*) FILTER (WHERE {c} = 1) FROM p) > "
        f"(SELECT count(*) FILTER (WHERE {c} = 0) FROM p) THEN 1.0 ELSE 0.0 END) ELSE {c} END AS {c}"
        for c in h.FLAGS
    )
    modes = ", ".join(f"coalesce({c}, {h._mode_sql(c, 'p')}) AS {c}" for c in ["painloc", "exang", "slope", "target"])
    means = ", ".join(f"coalesce({c}, (SELECT avg({c}) FROM p)) AS {c}" for c in ["painexer", "thaldur", "thalach"])
    return f"""
WITH p AS (SELECT * REPLACE ({h.AGE_SQL} AS age) FROM heart_records),
a AS (SELECT p.* REPLACE (
        CASE WHEN age <= 0 THEN (SELECT quantile_disc(age, 0.5) FROM p WHERE age > 0) ELSE age END AS age,
        CASE WHEN trestbps < 100 THEN 100.0 ELSE trestbps END AS trestbps,
        CASE WHEN oldpeak < 0 THEN 0.0 WHEN oldpeak > 4 THEN 4.0 ELSE oldpeak END AS oldpeak,
        {means}, {modes}, {fl}) FROM p),
b AS (SELECT a.* REPLACE (CAST(trunc(age) AS INTEGER) AS age, CAST(trunc(sex) AS INTEGER) AS sex) FROM a WHERE age IS NOT NULL)
SELECT b.record_id, b.site, b.age, b.sex, b.cp, b.painloc, b.painexer, b.trestbps, b.chol, b.fbs, b.prop, b.nitr, b.pro,
       b.diuretic, b.thaldur, b.thalach, b.exang, b.slope, b.oldpeak, b.target,
       CASE WHEN b.smoke IN (0, 1) THEN b.smoke ELSE coalesce(b1.rate, 0.0) END AS smoke_source1,
       CASE WHEN b.smoke IN (0, 1) THEN b.smoke
            ELSE CASE WHEN b.sex = 0 THEN b2.rate WHEN b.sex = 1 THEN round(b2.rate * b2.male_ratio, 3) END END AS smoke_source2
FROM b
LEFT JOIN (SELECT * FROM rate_bands WHERE source = 1) b1 ON b.age >= b1.lo AND (b1.hi IS NULL OR b.age <= b1.hi)
LEFT JOIN (SELECT * FROM rate_bands WHERE source = 2) b2 ON b.age >= b2.lo AND (b2.hi IS NULL OR b.age <= b2.hi)
"""


HEART_CLEAN_CLAMP_SQL = _clamp_sql()


# ---- prepared training data ------------------------------------------------------


def prepared_split(spark: SparkSession, root: str, test_size: float = 0.1, seed: int = SEED, with_site: bool = True):
    """Nullify-cleaned records, stratified split, preprocessing fitted on training rows.

    Returns (train, test, feature columns); both frames carry ``label`` and a
    ``features`` vector and are materialized in the shared checkpoint folder.
    """
    cleaned = heart.clean_nullify(heart.heart_records(spark, root), load_table(spark, root, "rate_bands"))
    return prepare(cut_lineage(stratified_split(cleaned, test_size, seed)), heart.numeric_feature_columns(cleaned), with_site)


def prepare(split: DataFrame, numeric: list[str], with_site: bool = True):
    """Preprocess rows that carry their ``split``; returns what ``prepared_split`` does."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    fitted = features.preprocess_fit(train, numeric, ["site"] if with_site else [])
    keep = ["record_id", "_copy", "target"]
    ptrain = features.preprocess_apply(train, fitted, keep)
    ptest = features.preprocess_apply(test, fitted, keep)
    cols = [c for c in ptrain.columns if c not in keep]
    ptrain = models.with_features(ptrain, cols).withColumn("label", F.col("target").cast("double"))
    ptest = models.with_features(ptest, cols).withColumn("label", F.col("target").cast("double"))
    return cut_lineage(models.spread_rows(ptrain, train.count(), KEY)), cut_lineage(ptest), cols


def test_majority_share(test: DataFrame, label: str = "label") -> float:
    counts = test.groupBy(label).count().agg(F.max("count").alias("m"), F.sum("count").alias("n")).first()
    return counts["m"] / counts["n"]


def model_report(spark: SparkSession, root: str, family: str, params: dict) -> DataFrame:
    """Fit one family and setting on prepared training rows; score the held-out rows."""
    train, test, _ = prepared_split(spark, root)
    _, scored = models.fit_score(family, params, train, test)
    m = models.metrics(scored)
    row = (family, models.params_text(params), m["accuracy"], m["auc"], test_majority_share(test))
    return spark.createDataFrame([row], MODEL_ROW)


def heart_logistic_regression_query(spark: SparkSession, root: str, C: float = 1.0) -> DataFrame:
    return model_report(spark, root, "logistic_regression", {"C": C})


def heart_decision_tree_query(spark: SparkSession, root: str, max_depth=None) -> DataFrame:
    return model_report(spark, root, "decision_tree", {"max_depth": max_depth})


def heart_random_forest_query(spark: SparkSession, root: str, n_trees: int = 100, max_depth=10) -> DataFrame:
    return model_report(spark, root, "random_forest", {"n_trees": n_trees, "max_depth": max_depth})


def heart_gbt_query(spark: SparkSession, root: str, rounds: int = 50, max_depth: int = 3, step: float = 0.1) -> DataFrame:
    return model_report(spark, root, "gbt", {"rounds": rounds, "max_depth": max_depth, "step": step})


def heart_linear_svm_query(spark: SparkSession, root: str, C: float = 1.0) -> DataFrame:
    return model_report(spark, root, "linear_svm", {"C": C})


def heart_rbf_svm_approx_query(spark: SparkSession, root: str, C: float = 1.0, dims: int = 500, gamma=None) -> DataFrame:
    """RBF-kernel SVM approximated by seeded random Fourier features and a linear SVM.

    The features are made anew in each pass over the training rows, as they are 20 times their size.
    """
    train, test, cols = prepared_split(spark, root)
    if gamma is None:
        var = stats.stack_columns(train, cols).agg(F.var_pop("value")).first()[0]
        gamma = 1.0 / (len(cols) * var) if var else 1.0
    n = train.count()
    mapping = kernel_svm.FourierMap.draw(len(cols), dims, gamma, SEED)
    machine = kernel_svm.fit_kernel_svm(train, cols, mapping, 1.0 / (C * max(n, 1)), n)
    m = models.metrics(cut_lineage(machine.scored(test)))
    params = models.params_text({"C": C, "dims": dims, "gamma": round(gamma, 6)})
    return spark.createDataFrame([("rbf_svm_approx", params, m["accuracy"], m["auc"], test_majority_share(test))], MODEL_ROW)


# ---- tuning -------------------------------------------------------------------------


def _param_maps(family: str, est, grid: list[dict], n_train: int):
    maps = []
    for g in grid:
        proto = models.make_estimator(family, g, n_train)
        pm = {}
        for p in proto.extractParamMap():
            if est.hasParam(p.name) and p.name in {
                "regParam", "elasticNetParam", "maxDepth", "numTrees", "maxIter", "stepSize",
            }:
                pm[est.getParam(p.name)] = proto.getOrDefault(p)
        maps.append(pm)
    return maps


def _forest_scores(family: str, grid: list[dict], folded: DataFrame, n_train: int, k: int) -> list[float]:
    """Mean fold accuracy of tree settings; per fold, only the largest and deepest forest is grown.

    A decision tree is a forest of one tree that sees all rows and features.
    """
    settings = [(g.get("n_trees", 1), models.tree_depth(g["max_depth"])) for g in grid]
    largest = {"n_trees": max(t for t, _ in settings), "max_depth": max(d for _, d in settings)}
    spark, base = folded.sparkSession, work_dir(folded.sparkSession, "forest-search")

    def one(fold: int) -> list[float]:
        learner = models.make_estimator("random_forest", largest, n_train)
        if family == "decision_tree":
            learner = learner.setFeatureSubsetStrategy("all").setBootstrap(False)
        nodes = forests.forest_nodes(spark, learner.fit(folded.where(F.col("fold") != fold)), f"{base}/{fold}")
        leads = forests.forest_leads(folded.where(F.col("fold") == fold), nodes, settings)
        right = [F.avg(((F.col(f"lead_{i}") > 0) == (F.col("label") == 1)).cast("double")) for i in range(len(grid))]
        return list(leads.agg(*right).first())

    with ThreadPoolExecutor(max_workers=k) as pool:
        found = list(pool.map(one, range(k)))
    return [sum(scores) / k for scores in zip(*found)]


def search(family: str, grid: list[dict], train: DataFrame, k: int = 5, metric: str = "accuracy", seed: int = SEED):
    """k-fold search stratified by class; returns (mean scores per setting, best index, folded rows, their number)."""
    n = train.count()
    folded = cut_lineage(models.spread_rows(sampling.assign_folds(train, k, seed + 7, KEY, groups=["target"]), n, KEY))
    needed = {"random_forest": {"n_trees", "max_depth"}, "decision_tree": {"max_depth"}}.get(family)
    if needed and metric == "accuracy" and len(grid) > 1 and all(needed == set(g) for g in grid):
        scores = _forest_scores(family, grid, folded, int(n * (k - 1) / k), k)
        return scores, models.best_setting(list(zip(grid, scores))), folded, n
    est = models.make_estimator(family, grid[0], n)
    maps = _param_maps(family, est, grid, int(n * (k - 1) / k))
    if metric == "accuracy":
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    else:
        ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    cv = CrossValidator(estimator=est, estimatorParamMaps=maps, evaluator=ev, numFolds=k, foldCol="fold", parallelism=8)
    scores = list(cv.fit(folded).avgMetrics)
    return scores, models.best_setting(list(zip(grid, scores))), folded, n


def tune(family: str, grid: list[dict], train: DataFrame, k: int = 5, metric: str = "accuracy", seed: int = SEED):
    """Search the grid, then fit the best setting on all rows; returns (mean scores, best index, model)."""
    scores, best, folded, n = search(family, grid, train, k, metric, seed)
    return scores, best, models.make_estimator(family, grid[best], n).fit(folded)


GRID_SEARCH_GRID = [{"n_trees": t, "max_depth": d} for t in (50, 100, 200) for d in (5, 10, 20)]


def heart_grid_search_query(spark: SparkSession, root: str, family: str = "random_forest", grid=None, k: int = 5) -> DataFrame:
    grid = GRID_SEARCH_GRID if grid is None else grid
    train, test, _ = prepared_split(spark, root)
    scores, best, refit = tune(family, grid, train, k)
    acc = evaluate.accuracy_value(models.scored(refit, test, family), "label", "prediction")
    rows = [(models.params_text(g), float(s), i == best, acc if i == best else None) for i, (g, s) in enumerate(zip(grid, scores))]
    return spark.createDataFrame(rows, "params string, mean_cv_score double, is_best boolean, test_accuracy double")


PENALTIES = [(reg, l1) for reg in (0.01, 0.1, 1.0) for l1 in (0.0, 0.5, 1.0)]


def heart_elastic_net_grid_query(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Search penalty strength and L1 share of a logistic regression by k-fold AUC; test the best setting."""
    records = heart.heart_records(spark, root)
    cleaned = heart.clean_clamp(records, load_table(spark, root, "rate_bands"))
    split = stratified_split(records).select(*KEY, "split")
    rows = cut_lineage(sampling.number_copies(cleaned).join(split, KEY))
    train, test, _ = prepare(rows, heart.numeric_feature_columns(cleaned))
    folded = cut_lineage(sampling.assign_folds(train, k, SEED + 7, KEY, groups=["target"]))
    est = LogisticRegression(standardization=False)
    maps = [{est.regParam: reg, est.elasticNetParam: l1} for reg, l1 in PENALTIES]
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)
    found = CrossValidator(estimator=est, estimatorParamMaps=maps, evaluator=auc, numFolds=k, foldCol="fold", parallelism=8).fit(folded)
    best = models.best_setting(list(zip(PENALTIES, found.avgMetrics)))
    test_auc = auc.evaluate(est.fit(train, maps[best]).transform(test))
    out = [(*p, float(s), i == best, test_auc if i == best else None) for i, (p, s) in enumerate(zip(PENALTIES, found.avgMetrics))]
    return spark.createDataFrame(out, "reg_param double, elastic_net double, mean_cv_auc double, is_best boolean, test_auc double")


def heart_cross_val_scores_query(spark: SparkSession, root: str, k: int = 5, C: float = 1.0) -> DataFrame:
    """Accuracy of logistic regression on each of k stratified folds of the training rows, and the mean."""
    train, _, _ = prepared_split(spark, root)
    folded = cut_lineage(sampling.assign_folds(train, k, SEED + 7, KEY, groups=["target"]))
    sizes = {r["fold"]: r["n"] for r in folded.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    def one_fold(f: int):
        fit_rows = folded.where(F.col("fold") != f)
        held = folded.where(F.col("fold") == f)
        _, s = models.fit_score("logistic_regression", {"C": C}, fit_rows, held, n_train=total - sizes.get(f, 0))
        return (f + 1, int(sizes.get(f, 0)), evaluate.accuracy_value(s, "label", "prediction"))

    # folds are independent Spark jobs; submit them together so the cluster runs them side by side
    with ThreadPoolExecutor(max_workers=k) as pool:
        rows = list(pool.map(one_fold, range(k)))
    mean = sum(r[2] for r in rows) / k
    rows.insert(0, (0, int(total), mean))
    return spark.createDataFrame(rows, "fold int, n_rows bigint, accuracy double")


# Families compared, each searched over its preset grid (``models.GRIDS``).
COMPARED_FAMILIES = ["logistic_regression", "decision_tree", "random_forest", "linear_svm"]


def heart_compare_classifiers_query(spark: SparkSession, root: str, grids=None) -> DataFrame:
    """Tune each family by 5-fold stratified search on training rows; score the held-out rows."""
    grids = {f: models.GRIDS[f] for f in COMPARED_FAMILIES} if grids is None else grids
    train, test, _ = prepared_split(spark, root, with_site=False)
    rows = []
    for family, grid in grids.items():
        scores, best, refit = tune(family, grid, train)
        m = models.metrics(models.scored(refit, test, family))
        rows.append((family, models.params_text(grid[best]), float(scores[best]), m["accuracy"], m["auc"]))
    return spark.createDataFrame(rows, "family string, best_params string, cv_accuracy double, test_accuracy double, test_auc double")


def heart_select_best_model_query(spark: SparkSession, root: str) -> DataFrame:
    """Candidates are one setting of each family, scored by their mean accuracy over five folds of the training rows."""
    train, _, _ = prepared_split(spark, root)
    rows = []
    for pos, family in enumerate(["logistic_regression", "decision_tree", "random_forest", "linear_svm"]):
        setting = {"n_trees": 100, "max_depth": 10} if family == "random_forest" else {}
        scores, *_ = search(family, [setting], train, 5, "accuracy", SEED)
        rows.append((family, pos, float(scores[0])))
    cands = spark.createDataFrame(rows, "candidate string, position int, score double")
    return evaluate.select_best(cands)


# ---- two branches, saved model, batch scoring ------------------------------------


BRANCH_FEATURES = {
    "product": ("SELECT *, CAST(age AS DOUBLE) * trestbps AS age_x_trestbps FROM __THIS__", "age_x_trestbps"),
    "ratio": ("SELECT *, try_divide(chol, thalach) AS chol_per_thalach FROM __THIS__", "chol_per_thalach"),
}


def branch_pipeline(branch: str, numeric: list[str], n_train: int, seed: int = SEED) -> Pipeline:
    """Engineered feature, median imputation, scaling and the branch's classifier as one pipeline."""
    stmt, extra = BRANCH_FEATURES[branch]
    cols = numeric + [extra]
    imputed = [f"{c}__imp" for c in cols]
    if branch == "product":
        clf = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / max(n_train, 1), standardization=False)
    else:
        clf = RandomForestClassifier(
            featuresCol="features", labelCol="label", numTrees=100, maxDepth=10, seed=seed, **models.TREE_SETTINGS
        )
    return Pipeline(
        stages=[
            SQLTransformer(statement=stmt),
            Imputer(inputCols=cols, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            clf,
        ]
    )


def two_branch_training(spark: SparkSession, cleaned: DataFrame, model_path: str, seed: int = SEED):
    """Train both branches on one 80/20 split, keep the better (ratio on ties), save and verify it.

    Returns (rows of (branch, validation_accuracy, chosen), chosen branch).
    """
    split = cut_lineage(sampling.split_exact(cut_lineage(sampling.number_copies(cleaned)), 0.2, seed, KEY).withColumn(
        "label", F.col("target").cast("double")
    ))
    train = split.where(F.col("split") == "train")
    valid = split.where(F.col("split") == "test")
    numeric = [c for c in heart.numeric_feature_columns(cleaned) if c != "_copy"]
    n = train.count()
    acc, fitted = {}, {}
    for branch in ("product", "ratio"):
        fitted[branch] = branch_pipeline(branch, numeric, n).fit(train)
        acc[branch] = evaluate.accuracy_value(fitted[branch].transform(valid), "label", "prediction")
    chosen = "product" if acc["product"] > acc["ratio"] else "ratio"
    models.save_model(fitted[chosen], model_path)
    reloaded = PipelineModel.load(model_path)
    a = fitted[chosen].transform(valid).select(*KEY, F.col("prediction").alias("p1"))
    b = reloaded.transform(valid).select(*KEY, F.col("prediction").alias("p2"))
    mismatched = a.join(b, KEY).where(F.col("p1") != F.col("p2")).count()
    if mismatched:
        raise RuntimeError(f"reloaded model disagrees on {mismatched} rows")
    rows = [(br, acc[br], br == chosen) for br in ("product", "ratio")]
    return rows, chosen


def heart_two_branch_training_query(spark: SparkSession, root: str) -> DataFrame:
    cleaned = heart.clean_basic(heart.heart_records(spark, root))
    rows, _ = two_branch_training(spark, cleaned, work_dir(spark, "heart-model") + "/model")
    return spark.createDataFrame(rows, "branch string, validation_accuracy double, chosen boolean")


def batch_score(model_path: str, records: DataFrame) -> DataFrame:
    """Score records with a saved pipeline: ``(record_id, prediction, probability)``."""
    model = PipelineModel.load(model_path)
    out = model.transform(records)
    p = vector_to_array("probability")[1]
    return out.select("record_id", (p > 0.5).cast("int").alias("prediction"), p.alias("probability"))


def heart_batch_scoring_query(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "heart-scoring")
    cleaned = heart.clean_basic(heart.heart_records(spark, root))
    two_branch_training(spark, cleaned, f"{base}/model")
    scored = batch_score(f"{base}/model", cleaned)
    scored.write.mode("overwrite").parquet(f"{base}/scored")
    return spark.read.parquet(f"{base}/scored")
