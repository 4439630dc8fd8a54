"""Continuously maintained keyed order table fed by a stream of order puts.

The stream is read with Structured Streaming; its progress (source offsets and
committed batch ids) lives in a checkpoint folder, so a restarted query resumes
after the last committed batch and replays an interrupted one with the same
input.

Each micro-batch is merged into the table as a change set: the batch is first
reduced to one row per key (the put with the greatest load sequence), typed,
and written to ``<table>/changes/batch=<id>``, replacing that folder. Replaying
a batch therefore rewrites the same files instead of adding rows, and because
the winner of a key is decided by load sequence, applying any set of puts more
than once or in any order gives the same table. Reading the table reduces the
change sets per key again, a partial aggregate that never sorts one key's puts
in a single task. ``compact`` folds everything up to the latest batch into a
snapshot; later reads combine that snapshot with newer change sets only, found
by partition pruning on the batch number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from tabprep.operators import relational
from tabprep.plans.orders import KEYS, TABLE_COLUMNS, typed_puts


def merge_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Reduce one batch of puts to one typed row per key and store it as that batch's change set."""
    changes = typed_puts(relational.upsert_by_key(batch, KEYS, "load_seq")).select(*TABLE_COLUMNS)
    changes.write.mode("overwrite").parquet(f"{table_path}/changes/batch={batch_id:012d}")


def start_upsert_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream of puts from Parquet files under ``source`` into the keyed table."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batches(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Batch numbers of the complete ``<prefix>=<n>`` folders below ``folder``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_keyed_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current keyed table: per key, the row with the greatest load sequence.

    Reads the latest snapshot (if any) and only the change sets written after it.
    """
    snaps = _batches(spark, f"{table_path}/snapshots", "upto")
    changes = spark.read.schema(TABLE_SCHEMA).option("basePath", f"{table_path}/changes").parquet(f"{table_path}/changes")
    if snaps:
        changes = changes.where(F.col("batch") > F.lit(snaps[-1]))
    rows = changes.select(*TABLE_COLUMNS)
    if snaps:
        rows = rows.unionByName(spark.read.parquet(f"{table_path}/snapshots/upto={snaps[-1]:012d}").select(*TABLE_COLUMNS))
    return relational.upsert_by_key(rows, KEYS, "load_seq")


def compact(spark: SparkSession, table_path: str) -> int | None:
    """Write the current table as a snapshot covering every complete change set; return its batch number.

    Runs between or alongside micro-batches: a change set finished later has a
    greater batch number and is still read on top of the snapshot.
    """
    done = _batches(spark, f"{table_path}/changes", "batch")
    if not done:
        return None
    upto = done[-1]
    snaps = _batches(spark, f"{table_path}/snapshots", "upto")
    base = spark.read.parquet(f"{table_path}/snapshots/upto={snaps[-1]:012d}") if snaps else None
    changes = spark.read.schema(TABLE_SCHEMA).option("basePath", f"{table_path}/changes").parquet(f"{table_path}/changes")
    lo = snaps[-1] if snaps else -1
    rows = changes.where((F.col("batch") > F.lit(lo)) & (F.col("batch") <= F.lit(upto))).select(*TABLE_COLUMNS)
    if base is not None:
        rows = rows.unionByName(base.select(*TABLE_COLUMNS))
    relational.upsert_by_key(rows, KEYS, "load_seq").write.mode("overwrite").parquet(
        f"{table_path}/snapshots/upto={upto:012d}"
    )
    return upto


TABLE_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("order_id", StringType()),
        StructField("order_date", DateType()),
        StructField("total_amount", DecimalType(12, 2)),
        StructField("product_category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("load_seq", LongType()),
    ]
)
