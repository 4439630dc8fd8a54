"""Records of text files that may span lines or share one: CSV with line breaks in fields, JSON objects.

Files are read line by line, so that one large file is read by many tasks. Whether a line begins a
new record depends on the lines before it. That knowledge is carried first along the lines of a file
split and then from split to split, of which a file has few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tabprep.sources.tables import cut_lineage, work_dir

_BLANK = " \t\r"
#: A piece of a line with the start of at most one JSON object in it. An opening brace goes on with
#: the object around it only after a comma, a colon or a bracket; strings are skipped.
_JSON_PIECE = r'\{?+(?:"(?:[^"\\]++|\\.)*+"?+|[\[,:]\s*+\{|[\[,:]|[^"{\[,:]++)*+'


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines with their file and position: ``_block`` is the file split, ``_row`` grows within it.

    Both are fixed by the file layout, so a retried task reproduces them.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )


def _stored(lines: DataFrame) -> DataFrame:
    """Lines read back from the shared working folder, so that many small files are opened only once."""
    path = work_dir(lines.sparkSession, "lines")
    lines.write.parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def _before_split(parts: DataFrame, carried: str, per_split: Column) -> DataFrame:
    """One row per file split with ``carried``: ``per_split`` summed over the splits before it."""
    splits = parts.groupBy("_path", "_block").agg(per_split.cast("long").alias("_sum"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return splits.select("_path", "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias(carried))


def _joined(parts: DataFrame, begins: Column) -> DataFrame:
    """Put parts together: a record is a part that ``begins`` one, and those after it up to the next.

    Returns (file_name, _block, _row, value) with the place of the record's first part. Parts before
    the first beginning of a file form a record of their own.
    """
    marked = parts.withColumn("_begins", begins.cast("long"))
    so_far = Window.partitionBy("_path", "_block").orderBy("_row", "_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = marked.withColumn("_here", F.sum("_begins").over(so_far)).join(_before_split(marked, "_earlier", F.sum("_begins")), ["_path", "_block"])
    place = F.struct("_block", "_row", "_part")
    records = numbered.groupBy("_path", (F.col("_earlier") + F.col("_here")).alias("_number")).agg(
        F.first("file_name").alias("file_name"),
        F.min(place).alias("_place"),
        F.array_sort(F.collect_list(F.struct("_block", "_row", "_part", "value"))).alias("_parts"),
    )
    text = F.array_join(F.col("_parts.value"), "\n")
    # records that share a line keep their order within it
    return records.select("file_name", "_place._block", "_place._row", "_place._part", text.alias("value"), "_path")


# ---- CSV ----------------------------------------------------------------------------


def _quoted_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines with ``_odd``, 1 where a line holds an odd number of quotes, so that a field goes on in the next."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return read_lines(spark, path).withColumn("_odd", (quotes % 2).cast("long")).withColumn("_part", F.lit(0))


def csv_spans_lines(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether any quoted field of the CSV files holds a line break; reads up to the first one."""
    return _spans_lines(_quoted_lines(spark, path))


def _spans_lines(lines: DataFrame) -> bool:
    quoted = F.filter(F.split("value", '"'), lambda part, k: (k % 2 == 1) & part.contains("\r"))
    returns = F.col("value").contains("\r") & (F.size(quoted) > 0)
    return not lines.where((F.col("_odd") == 1) | returns).isEmpty()


def csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Records of CSV files as text, with line breaks inside quoted fields kept; blank lines are left out.

    A line belongs to the record before it if the quotes before it in its file are odd in number. Files
    without such lines are passed on by line. A quote that is never closed joins the rest of its file,
    as in any CSV reader.
    """
    lines = _stored(_quoted_lines(spark, path))
    every = lines.select("file_name", "_block", "_row", "_part", "value", "_path")
    if _spans_lines(lines):
        broken = cut_lineage(lines.where("_odd = 1").select("_path").distinct())
        every = every.join(broken, "_path", "left_anti").unionByName(_csv_joined(cut_lineage(lines.join(broken, "_path", "left_semi"))))
    return every.withColumn("value", F.regexp_replace("value", "\r$", "")).where("value <> ''")


def _csv_joined(rest: DataFrame) -> DataFrame:
    """Records of the lines of files in which some record takes several lines."""
    before = Window.partitionBy("_path", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    rest = rest.join(_before_split(rest, "_carried", F.sum("_odd")), ["_path", "_block"])
    rest = rest.withColumn("_open", (F.col("_carried") + F.coalesce(F.sum("_odd").over(before), F.lit(0))) % 2)
    return _joined(rest, F.col("_open") == 0)


def split_headers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Part the first record of every file from the others; both as text in ``value``, by ``_path``."""
    place = F.struct("_block", "_row")
    headers = cut_lineage(records.groupBy("_path").agg(F.min_by("value", place).alias("_header"), F.min(place).alias("_first")))
    body = records.join(headers.drop("_header"), "_path").where(place > F.col("_first")).drop("_first")
    return headers.select("_path", F.col("_header").alias("value")), body


def text_fields(names: list[str]) -> str:
    """A schema of text columns."""
    return ", ".join(f"`{name}` string" for name in names)


def cells(value: Column, width: int) -> Column:
    """The fields of a CSV record as an array of ``width`` texts; empty and absent ones are NULL."""
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    fields = F.from_csv(value, text_fields([f"c{k}" for k in range(width)]), options)
    return F.array(*[fields[f"c{k}"] for k in range(width)])


def narrowest_types(table: DataFrame) -> DataFrame:
    """Cast text columns to the first type that holds all their values: int, bigint, double, date, timestamp, boolean."""
    kinds = ("int", "bigint", "double", "date", "timestamp", "boolean")

    def fits(name: str, kind: str) -> Column:
        value = F.col(f"`{name}`")
        if kind == "boolean":
            good = F.lower(value).isin("true", "false")
        elif kind in ("date", "timestamp"):
            good = value.rlike(r"^\d{4}-\d\d-\d\d" + ("$" if kind == "date" else "")) & value.try_cast(kind).isNotNull()
        else:
            good = value.try_cast(kind).isNotNull() & ~value.rlike("[dDfF]$")
        return F.coalesce(F.bool_and(good), F.lit(False))

    checks = [F.array(*[fits(name, kind) for kind in kinds]).alias(f"c{k}") for k, name in enumerate(table.columns)]
    found = table.agg(*checks).first() if table.columns else []
    chosen = [next((kind for kind, fit in zip(kinds, fits_all) if fit), "string") for fits_all in found]
    return table.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in zip(table.columns, chosen)])


# ---- JSON ---------------------------------------------------------------------------


def json_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The outermost objects (or arrays) of JSON files as text, however they are spread over lines.

    Between two outermost objects stands neither comma nor colon, so an opening brace after anything
    else begins the next one. That also ends an object whose closing brace is missing. Files that hold
    one object on every line are passed on by line.
    """
    lines = read_lines(spark, path).where(F.rtrim("value", F.lit(_BLANK)) != "")
    pieces = F.filter(F.regexp_extract_all("value", F.lit(_JSON_PIECE), 0), lambda p: F.btrim(p, F.lit(_BLANK)) != "")
    bare = F.btrim("value", F.lit(_BLANK))
    whole = (F.size(pieces) == 1) & bare.startswith("{") & bare.endswith("}")
    lines = _stored(lines.withColumn("_whole", whole))
    spread = cut_lineage(lines.where("not _whole").select("_path").distinct())
    plain = lines.join(spread, "_path", "left_anti").select("file_name", "_block", "_row", F.lit(0).alias("_part"), "value", "_path")
    parts = lines.join(spread, "_path", "left_semi").select("_path", "file_name", "_block", "_row", F.posexplode(pieces).alias("_part", "value"))
    parts = cut_lineage(parts.withColumn("_last", F.right(F.rtrim("value", F.lit(_BLANK)), F.lit(1))))
    # what the last part before each split ends with
    ends = parts.groupBy("_path", "_block").agg(F.max_by("_last", F.struct("_row", "_part")).alias("_end"))
    ends = ends.select("_path", "_block", F.lag("_end").over(Window.partitionBy("_path").orderBy("_block")).alias("_end"))
    previous = F.lag("_last").over(Window.partitionBy("_path", "_block").orderBy("_row", "_part"))
    parts = parts.withColumn("_previous", previous).join(ends, ["_path", "_block"])
    previous = F.coalesce("_previous", "_end", F.lit(""))
    begins = F.ltrim("value", F.lit(_BLANK)).startswith("{") & ~previous.isin(",", ":", "[")
    return plain.unionByName(_joined(parts, begins))


def json_columns(records: DataFrame, schema: StructType, damaged: str | None = None) -> DataFrame:
    """One row per object of ``json_records``, parsed under ``schema``.

    Text that is no valid JSON gives one row of NULLs; its text goes to the column ``damaged`` if named.
    """
    parsed = records.withColumn("_objects", F.from_json("value", ArrayType(schema)))
    parsed = parsed.where(F.col("_objects").isNull() | (F.size("_objects") > 0))
    rows = parsed.select("*", F.posexplode_outer("_objects").alias("_item", "_object"))
    text = [F.when(F.col("_objects").isNull(), F.col("value")).alias(damaged)] if damaged else []
    place = [F.col("_part") + F.coalesce("_item", F.lit(0))]
    return rows.select("file_name", *[F.col("_object")[f.name].alias(f.name) for f in schema.fields], *text, "_block", "_row", place[0].alias("_part"))
