"""Feature engineering with fit/apply pairs.

Each fitted operator's ``fit`` returns a small statistics object (a dict or a
statistics DataFrame with one row per column) and ``apply`` projects with it, so
test rows are always transformed with training statistics. Applying is one
``select`` of built-in expressions: no UDF, no join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.operators import stats
from tabprep.sources.tables import cut_lineage

MAX_CATEGORIES = 10_000
#: Values of a column whose indexes are broadcast; each of the others holds at most this part of the rows.
FREQUENT_VALUES = 10_000


def _replace(df: DataFrame, exprs) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


# ---- standardization -------------------------------------------------------


def standardize_fit(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population sd of each column, in one aggregate."""
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
    ).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize_apply(df: DataFrame, fitted: Mapping[str, tuple]) -> DataFrame:
    """(x - mean) / sd; a zero sd gives 0; NULL stays NULL."""
    exprs = {}
    for c, (m, s) in fitted.items():
        x = F.col(c).cast("double")
        if m is None:
            exprs[c] = x
        elif s is None or s == 0:
            exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (x - F.lit(m)) / F.lit(s)
    return _replace(df, exprs)


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return standardize_apply(df, standardize_fit(df, cols))


# ---- categorical encodings -------------------------------------------------


def vocabulary_fit(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-NULL values per column, refused beyond ``MAX_CATEGORIES``."""
    vc = stats.value_counts(df, cols, "string")
    rows = vc.select("column_name", "value").limit(MAX_CATEGORIES * max(1, len(cols)) + 1).collect()
    if len(rows) > MAX_CATEGORIES * max(1, len(cols)):
        raise ValueError("too many categories for one-hot encoding")
    vocab = {c: [] for c in cols}
    for r in rows:
        vocab[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in vocab.items()}


def one_hot(df: DataFrame, vocab: Mapping[str, Sequence[str]], out_type: str = "int", drop: bool = True) -> DataFrame:
    """One ``col_value`` indicator per category; NULL or unseen values give all zeros."""
    extra = []
    for c, values in vocab.items():
        for v in values:
            extra.append(F.when(F.col(c) == F.lit(v), 1).otherwise(0).cast(out_type).alias(f"{c}_{v}"))
    keep = [F.col(c) for c in df.columns if not (drop and c in vocab)]
    return df.select(*keep, *extra)


def label_encode_fit(df: DataFrame, col: str) -> DataFrame:
    """``(column_name, value, index, code)``: 0-based position of each value in sorted order, and by frequency."""
    codes = index_by_frequency_fit(df, [col])
    return _ranked(codes, [F.col("column_name"), F.col("value")], "code")


def label_encode(df: DataFrame, col: str, codes: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Add ``<col>_encoded``: 0-based position among sorted distinct values; NULL and unseen values give NULL."""
    codes = label_encode_fit(df, col) if codes is None else codes
    return _with_code(df, codes, col, "code", out or f"{col}_encoded", F.lit(None)).withColumn(out or f"{col}_encoded", F.col(out or f"{col}_encoded").cast("int"))


def _ranked(table: DataFrame, order: list, name: str) -> DataFrame:
    """Add ``name``, the 0-based rank within ``column_name`` in the given order, which starts with that column.

    Rows are sorted across partitions; a row number within each partition plus the column's rows in
    the partitions before it gives the rank.
    """
    place = F.monotonically_increasing_id()
    ranges = table.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(ranges.withColumn("part", F.shiftright(place, 33)).withColumn("place", place))
    # one row per column and partition
    parts = placed.groupBy("column_name", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.partitionBy("column_name").orderBy("part")) - F.col("size")
    parts = parts.select("column_name", "part", (before - F.col("first")).alias("shift"))
    rank = (F.col("place") + F.col("shift")).cast("double").alias(name)
    return placed.join(F.broadcast(parts), ["column_name", "part"]).select(*table.columns, rank)


def index_by_frequency_fit(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, index)``: 0-based rank by descending frequency, ties by ascending value."""
    counts = stats.value_counts(df, cols, "string").select("column_name", "value", "cnt")
    return _ranked(counts, [F.col("column_name"), F.desc("cnt"), F.col("value")], "index").drop("cnt")


def index_by_frequency_apply(df: DataFrame, codes: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<col>_index``; NULL and unseen values get the most frequent value's index, 0."""
    for c in cols:
        df = _with_code(df, codes, c, "index", f"{c}_index", F.lit(0.0))
    return df


def _with_code(df: DataFrame, codes: DataFrame, col: str, code: str, out: str, default) -> DataFrame:
    """Add ``out``, the ``code`` of each value of ``col``; ``default`` for NULL and unseen values.

    The ``FREQUENT_VALUES`` first values by frequency are broadcast, so that none of them gathers its
    rows in one task. Only columns with more values are also joined by value, and there the rows
    that need no further value are spread by their hash.
    """
    own = codes.where(F.col("column_name") == col)
    frequent = own.where(F.col("index") < FREQUENT_VALUES).select(F.col("value").alias("_value"), F.col(code).alias("_index"))
    found = df.join(F.broadcast(frequent), F.col(col).cast("string") == F.col("_value"), "left").drop("_value")
    rare = own.where(F.col("index") >= FREQUENT_VALUES)
    index = F.col("_index")
    if not rare.isEmpty():
        rare = rare.select(F.col("value").alias("_value"), F.lit(0).cast("long").alias("_none"), F.col(code).alias("_rare"))
        open_value = F.when(F.col("_index").isNull(), F.col(col).cast("string"))
        found = found.withColumn("_key", F.coalesce(open_value, F.lit("")))
        found = found.withColumn("_spread", F.when(open_value.isNull(), F.xxhash64(*df.columns)).otherwise(F.lit(0)))
        found = found.join(rare, (F.col("_key") == F.col("_value")) & (F.col("_spread") == F.col("_none")), "left")
        index = F.coalesce("_index", "_rare")
    return found.withColumn(out, F.coalesce(index, default)).drop("_index", "_rare", "_key", "_value", "_spread", "_none")


def one_hot_vectors(df: DataFrame, codes: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<col>_vector``, a sparse indicator vector with one place per value of ``codes``, however many.

    Values are numbered by frequency, as ``index_by_frequency_fit`` gives them. NULL and unseen values
    have no place set.
    """
    sizes = {r["column_name"]: r["count"] for r in codes.groupBy("column_name").count().collect()}
    for c in cols:
        size = sizes.get(c, 0)
        df = _with_code(df, codes, c, "index", "_place", F.lit(float(size)))
        # one place more than there are values, which the encoder then drops
        named = df.withColumn("_place", F.col("_place").alias("_place", metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}}))
        encoder = OneHotEncoder(inputCols=["_place"], outputCols=[f"{c}_vector"], dropLast=True)
        df = encoder.fit(named).transform(named).drop("_place")
    return df


# ---- min-max scaling -------------------------------------------------------


def minmax_fit(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Statistics table ``(name, data_min, data_max, scale, min)``, one row per column.

    scale = 1 / (max - min), or 1 for a constant column; min = -data_min * scale.
    """
    agg = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols], *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols])
    structs = [F.struct(F.lit(c).alias("name"), F.col(f"lo_{c}").alias("data_min"), F.col(f"hi_{c}").alias("data_max")) for c in cols]
    t = agg.select(F.inline(F.array(*structs)))
    rng = F.col("data_max") - F.col("data_min")
    scale = F.when(rng == 0, F.lit(1.0)).otherwise(F.lit(1.0) / rng)
    t = t.withColumn("scale", scale)
    return t.withColumn("min", -F.col("data_min") * F.col("scale"))


def _stats_dict(stats_df: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["name"]: (r["scale"], r["min"]) for r in stats_df.select("name", "scale", "min").collect()}


def minmax_apply(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """x * scale + min, not clipped; columns without statistics pass through."""
    st = _stats_dict(stats_df)
    exprs = {c: F.col(c) * F.lit(s) + F.lit(m) for c, (s, m) in st.items() if c in df.columns and s is not None}
    return _replace(df, exprs)


def minmax_invert(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """(y - min) / scale: undoes ``minmax_apply``."""
    st = _stats_dict(stats_df)
    exprs = {c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (s, m) in st.items() if c in df.columns and s is not None}
    return _replace(df, exprs)


# ---- pairwise features -----------------------------------------------------


def _pairs(cols: Sequence[str], squares: bool):
    for i, a in enumerate(cols):
        for b in cols[i if squares else i + 1 :]:
            yield a, b


def pairwise_products(
    df: DataFrame, cols: Sequence[str], squares: bool = True, name: str = "{a}_x_{b}", out_type: str = "bigint"
) -> DataFrame:
    """Product of each pair (i <= j with ``squares``, else i < j), widened before multiplying."""
    extra = [(F.col(a).cast(out_type) * F.col(b).cast(out_type)).alias(name.format(a=a, b=b)) for a, b in _pairs(cols, squares)]
    return df.select("*", *extra)


def pairwise_max(df: DataFrame, cols: Sequence[str], name: str = "max_{a}_{b}") -> DataFrame:
    """Larger value of each pair i < j, ignoring NULL (``greatest`` skips NULLs)."""
    extra = [F.greatest(F.col(a), F.col(b)).alias(name.format(a=a, b=b)) for a, b in _pairs(cols, False)]
    return df.select("*", *extra)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


class PairwiseProduct(Transformer, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """ML stage adding ``inputCols[i][0] * inputCols[i][1]`` as ``outputCols[i]``.

    ``inputCols`` lists pairs joined by '*' (for example ``'age*fare'``), so that
    the stage's params stay plain string lists and save and load with the pipeline.
    """

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    @keyword_only
    def setParams(self, inputCols=None, outputCols=None):
        kwargs = self._input_kwargs
        return self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = []
        for pair, out in zip(self.getInputCols(), self.getOutputCols()):
            a, b = pair.split("*")
            exprs.append((F.col(a).cast("double") * F.col(b).cast("double")).alias(out))
        return dataset.select("*", *exprs)


# ---- type-driven preprocessing --------------------------------------------


def preprocess_fit(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> dict:
    """Medians, mean and population sd of the median-filled numeric columns, and sorted vocabularies.

    The numeric statistics come from one per-value count table: the filled
    column's moments follow from the observed values plus (rows - count) copies
    of the median, so the data is read once for them.
    """
    exprs = {c: F.col(c) for c in numeric}
    vc = stats.value_counts_of(df.select(*numeric, F.lit(0.0).alias("_rows")), {**exprs, "_rows": F.col("_rows")}).persist()
    try:
        med = stats.fit_statistics_from_counts(vc, list(numeric))
        rows = vc.where(F.col("column_name") == "_rows").agg(F.sum("cnt")).first()[0] or 0
        sd = {}
        if numeric and rows:
            m = F.create_map(*[x for c in numeric for x in (F.lit(c), F.lit(med[c]).cast("double"))])
            filled = vc.where(F.col("column_name") != "_rows").withColumn("_med", m[F.col("column_name")])
            first = filled.groupBy("column_name").agg(
                F.sum("cnt").alias("n"), F.sum(F.col("value") * F.col("cnt")).alias("s"), F.first("_med").alias("med")
            )
            mean = (F.col("s") + (F.lit(rows) - F.col("n")) * F.col("med")) / F.lit(rows)
            means = {r["column_name"]: r["mean"] for r in first.select("column_name", mean.alias("mean")).collect()}
            mm = F.create_map(*[x for c in numeric for x in (F.lit(c), F.lit(means.get(c)).cast("double"))])
            dev = filled.withColumn("_mean", mm[F.col("column_name")]).groupBy("column_name").agg(
                F.sum(F.col("cnt") * F.pow(F.col("value") - F.col("_mean"), 2)).alias("ss"),
                F.sum("cnt").alias("n"),
                F.first("_med").alias("med"),
                F.first("_mean").alias("mean"),
            )
            total = F.col("ss") + (F.lit(rows) - F.col("n")) * F.pow(F.col("med") - F.col("mean"), 2)
            for r in dev.select("column_name", "mean", F.sqrt(total / F.lit(rows)).alias("sd")).collect():
                sd[r["column_name"]] = (r["mean"], r["sd"])
        sd = {c: sd.get(c, (None, None)) for c in numeric}
    finally:
        vc.unpersist()
    cat = df.select(*[F.coalesce(F.col(c), F.lit("missing")).alias(c) for c in categorical])
    vocab = vocabulary_fit(cat, categorical) if categorical else {}
    return {"median": med, "standard": sd, "vocab": vocab, "numeric": list(numeric), "categorical": list(categorical)}


def preprocess_apply(df: DataFrame, fitted: dict, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, the numeric block (median fill, standardize), then one-hot indicators."""
    med, sd, vocab = fitted["median"], fitted["standard"], fitted["vocab"]
    cols = [F.col(c) for c in keep]
    for c in fitted["numeric"]:
        x = F.coalesce(F.col(c).cast("double"), F.lit(med[c]).cast("double"))
        m, s = sd[c]
        if m is None:
            cols.append(x.alias(c))
        elif s is None or s == 0:
            cols.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
        else:
            cols.append(((x - F.lit(m)) / F.lit(s)).alias(c))
    for c in fitted["categorical"]:
        v = F.coalesce(F.col(c), F.lit("missing"))
        for val in vocab[c]:
            cols.append(F.when(v == F.lit(val), 1.0).otherwise(0.0).alias(f"{c}_{val}"))
    return df.select(*cols)
