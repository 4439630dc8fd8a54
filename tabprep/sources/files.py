"""File scans and sinks: CSV, JSON, XML, text and Parquet.

Every scan takes a declared schema where the format allows it, so that no
inference pass runs over the data, and keeps the source file name from the
scan's hidden ``_metadata`` column when asked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabprep.sources import records

FORMAT_RANK = {"csv": 0, "json": 1, "xml": 2}


def _with_file_name(df: DataFrame, keep: bool) -> DataFrame:
    if not keep:
        return df
    return df.select(F.col("_metadata.file_name").alias("file_name"), *[F.col(c) for c in df.columns])


def scan_csv(spark: SparkSession, path: str | list[str], infer: bool = True, header: bool = True, line_breaks: bool = True) -> DataFrame:
    """CSV from a file, folder, glob or object-store URI; types inferred or all text.

    The first file's header names the columns. Quoted fields may hold line breaks; ``line_breaks``
    False promises that none does and saves the look for them.
    """
    if not (line_breaks and records.csv_spans_lines(spark, path)):
        return spark.read.csv(path, header=header, inferSchema=infer, escape='"', mode="FAILFAST")
    rows = records.csv_records(spark, path)
    heads, body = records.split_headers(rows)
    first = heads.orderBy("_path").limit(1).select(F.regexp_count("value", F.lit(",")).alias("commas"), "value").first()
    names = [n for n in heads.where(F.col("value") == first["value"]).select(records.cells(F.col("value"), first["commas"] + 1)).first()[0] if n]
    if not header:
        names, body = [f"_c{k}" for k in range(len(names))], rows
    found = records.cells(F.col("value"), len(names))
    table = body.select(found.alias("cells")).select(*[F.col("cells")[k].alias(name) for k, name in enumerate(names)])
    return records.narrowest_types(table) if infer else table


def scan_csv_typed(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    header: bool = False,
    nan_value: str = "NaN",
    null_value: str = "",
    line_breaks: bool = True,
) -> DataFrame:
    """CSV under a declared schema: no inference pass. ``null_value`` fields (empty by default)
    are NULL, ``NaN`` is NaN.

    Leading and trailing white space in text is kept as stored. Quoted fields may hold line breaks;
    ``line_breaks`` False promises that none does and saves the look for them.
    """
    options = {
        "nullValue": null_value,
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nanValue": nan_value,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        "mode": "FAILFAST",
    }
    if not (line_breaks and records.csv_spans_lines(spark, path)):
        return spark.read.schema(schema).option("header", header).options(**options).csv(path)
    rows = records.csv_records(spark, path)
    if header:
        rows = records.split_headers(rows)[1]
    declared = spark.createDataFrame([], schema).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in declared.fields)
    return rows.select(F.from_csv("value", columns, options).alias("row")).select("row.*")


def scan_json(
    spark: SparkSession, path: str, schema: StructType, file_name: bool = False, with_position: bool = False, damaged: str | None = None
) -> DataFrame:
    """JSON objects under a declared schema, whether one per line or spread over lines and run together.

    Lines are read in parallel, also those of one large file. An object that is no valid JSON gives a
    row of NULLs and leaves the others alone; ``damaged`` names a column for its text.
    ``with_position`` adds ``_block``, ``_row`` and ``_part``, which order rows as in their file.
    """
    rows = records.json_columns(records.json_records(spark, path), schema, damaged)
    extra = ["_block", "_row", "_part"] if with_position else []
    text = [damaged] if damaged else []
    return rows.select(*(["file_name"] if file_name else []), *[f.name for f in schema.fields], *text, *extra)


def scan_xml(spark: SparkSession, path: str, row_tag: str, schema: StructType, file_name: bool = False) -> DataFrame:
    """One typed row per ``row_tag`` element under a declared schema; absent children are NULL."""
    df = spark.read.option("rowTag", row_tag).option("ignoreSurroundingSpaces", False).schema(schema).xml(path)
    return _with_file_name(df, file_name)


def scan_text(spark: SparkSession, path: str, file_name: bool = False) -> DataFrame:
    """One row per line of each text file; a missing final newline neither adds nor loses a line."""
    return _with_file_name(spark.read.option("lineSep", "\n").text(path), file_name)


def scan_parquet(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Every Parquet file of a folder as one table, columns merged by name."""
    return spark.read.option("mergeSchema", merge_schema).parquet(path)


def _positioned(df: DataFrame) -> DataFrame:
    """Add the file name and a within-file position taken at the scan.

    ``_block`` is the byte offset of the file split and ``_row`` increases with
    the row's place inside the split, so (file, _block, _row) follows file order.
    Both are fixed by the file layout, so a retried task reproduces them.
    """
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        *[F.col(c) for c in df.columns],
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )


def _csv_by_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headered CSV files whose columns may come in another order in each file, matched by name.

    Columns that a file lacks are NULL there; columns that the schema lacks are left out.
    """
    headers, body = records.split_headers(records.csv_records(spark, path))
    width = (headers.agg(F.max(F.regexp_count("value", F.lit(",")))).first()[0] or 0) + 1
    headers = headers.select("_path", records.cells(F.col("value"), width).alias("_names"))
    rows = body.join(headers, "_path").withColumn("_cells", records.cells(F.col("value"), width))
    values = [F.get("_cells", F.array_position("_names", f.name).cast("int") - 1).cast(f.dataType).alias(f.name) for f in schema.fields]
    return rows.select("file_name", *values, "_block", "_row", "_part")


def ingest_folder(
    spark: SparkSession, folder: str, schema: StructType, row_tag: str = "row", with_position: bool = False
) -> DataFrame:
    """All CSV, then all JSON, then all XML files of a folder, appended by column name.

    Adds ``file_name`` and ``format_rank`` (0 csv, 1 json, 2 xml) so that a later
    keep-first step can order rows by format, file and position (``_block``,
    ``_row``, ``_part`` with ``with_position``). Empty files and absent formats add no rows.
    """
    parts = []
    base = folder.rstrip("/")
    if glob_exists(spark, base, "*.csv"):
        parts.append(_csv_by_header(spark, f"{base}/*.csv", schema).withColumn("format_rank", F.lit(0)))
    if glob_exists(spark, base, "*.json"):
        js = scan_json(spark, f"{base}/*.json", schema, file_name=True, with_position=True)
        parts.append(js.withColumn("format_rank", F.lit(1)))
    if glob_exists(spark, base, "*.xml"):
        xml = spark.read.option("rowTag", row_tag).option("ignoreSurroundingSpaces", False).schema(schema).xml(f"{base}/*.xml")
        parts.append(_positioned(xml).withColumn("_part", F.lit(0)).withColumn("format_rank", F.lit(2)))
    if not parts:
        empty = spark.createDataFrame([], schema)
        parts.append(empty.select("*", *[F.lit(None).cast(t).alias(n) for n, t in
                                         (("file_name", "string"), ("_block", "long"), ("_row", "long"), ("_part", "int"), ("format_rank", "int"))]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    extra = ["_block", "_row", "_part"] if with_position else []
    return out.select(*[f.name for f in schema.fields], "file_name", "format_rank", *extra)


def glob_exists(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Whether the folder holds files matching ``pattern`` (a metadata listing, no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    fs = p.getFileSystem(conf)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "error", null_value: str = "") -> None:
    """CSV sink; ``mode`` 'overwrite' replaces the folder, 'error' fails if it exists.

    Timestamps keep microseconds; NULL is written as ``null_value`` (an empty
    field by default) and empty text as a quoted empty field.
    """
    (
        df.write.mode(mode)
        .option("header", header)
        .option("nullValue", null_value)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Parquet staging sink."""
    df.write.mode(mode).parquet(path)


def write_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Text sink for a single string column, one line per row."""
    df.write.mode(mode).text(path)


def csv_text_records(files: DataFrame, content: str, columns: list[str]) -> DataFrame:
    """Records of whole CSV files held in the text column ``content``, as text columns by header name.

    A name is the header's text before the first '('. Each file has its own column order; a column
    that it lacks is NULL, as are empty fields. A record takes one line.
    """
    lines = F.split(F.col(content), "\\r?\\n")
    widest = files.agg(F.max(F.size(F.split(lines[0], ",")))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(widest))
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

    def fields(line: Column) -> Column:
        return F.from_csv(line, schema, options)

    def in_order(row: str) -> Column:
        return F.array(*[F.col(row)[f"c{i}"] for i in range(widest)])

    parsed = files.select(fields(lines[0]).alias("header"), F.explode(F.slice(lines, 2, 1 << 30)).alias("line"))
    parsed = parsed.where(F.col("line") != "").select("header", fields(F.col("line")).alias("record"))
    names = F.transform(in_order("header"), lambda name: F.substring_index(name, "(", 1))
    rows = parsed.select(names.alias("names"), in_order("record").alias("values"))
    return rows.select(*[F.get("values", (F.array_position("names", c) - 1).cast("int")).alias(c) for c in columns])
