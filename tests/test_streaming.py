"""The keyed order table fed by a stream of puts, across a restart and a replayed delivery."""

from tabprep.plans.orders import current_orders
from tabprep.streaming import upsert

SCHEMA = (
    "customer_id string, order_id string, order_date string, total_amount string, product_category string, "
    "quantity int, load_seq bigint, loaded_at timestamp_ntz"
)
# made-up order puts for the test: a late put (seq 2 after seq 5), a repeated delivery, a bad date
FIRST = [
    ("C1", "O1", "2024-01-05", "10.50", "Toys", 1, 1, None),
    ("C1", "O1", "2024/01/06", " 11.00 ", "Toys", 2, 5, None),
    ("C2", "O9", "2024-13-01", "n/a", None, None, 3, None),
]
SECOND = [
    ("C1", "O1", "2024-01-04", "9.99", "Toys", 7, 2, None),
    ("C2", "O9", "2024-02-29", "7", "Books", 4, 6, None),
    ("C2", "O9", "2024-02-29", "7", "Books", 4, 6, None),
    ("C3", "O2", None, None, "Books", 1, 4, None),
]


def test_stream_restart_matches_batch_upsert(spark, tmp_path):
    src, table, progress = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "progress")
    spark.createDataFrame(FIRST, SCHEMA).write.parquet(f"{src}/round=1")
    schema = spark.createDataFrame(FIRST, SCHEMA).schema
    upsert.start_upsert_stream(spark, f"{src}/*", schema, table, progress, 1).awaitTermination()
    spark.createDataFrame(SECOND, SCHEMA).write.parquet(f"{src}/round=2")
    upsert.start_upsert_stream(spark, f"{src}/*", schema, table, progress, 1).awaitTermination()
    upsert.start_upsert_stream(spark, f"{src}/*", schema, table, progress, 1).awaitTermination()
    got = sorted(map(tuple, upsert.read_keyed_table(spark, table).collect()))
    want = sorted(map(tuple, current_orders(spark.createDataFrame(FIRST + SECOND, SCHEMA)).collect()))
    assert got == want
    by_key = {(r[0], r[1]): r for r in got}
    assert by_key[("C1", "O1")][6] == 5 and str(by_key[("C1", "O1")][2]) == "2024-01-06"
    assert by_key[("C2", "O9")][3] is not None and len(got) == 3


def test_compaction_keeps_the_table_and_newer_change_sets(spark, tmp_path):
    src, table, progress = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "progress")
    schema = spark.createDataFrame(FIRST, SCHEMA).schema
    spark.createDataFrame(FIRST, SCHEMA).write.parquet(f"{src}/round=1")
    upsert.start_upsert_stream(spark, f"{src}/*", schema, table, progress, 1).awaitTermination()
    before = sorted(map(tuple, upsert.read_keyed_table(spark, table).collect()))
    upto = upsert.compact(spark, table)
    assert upto is not None
    assert sorted(map(tuple, upsert.read_keyed_table(spark, table).collect())) == before
    spark.createDataFrame(SECOND, SCHEMA).write.parquet(f"{src}/round=2")
    upsert.start_upsert_stream(spark, f"{src}/*", schema, table, progress, 1).awaitTermination()
    got = sorted(map(tuple, upsert.read_keyed_table(spark, table).collect()))
    want = sorted(map(tuple, current_orders(spark.createDataFrame(FIRST + SECOND, SCHEMA)).collect()))
    assert got == want
    assert upsert.compact(spark, table) > upto
    assert sorted(map(tuple, upsert.read_keyed_table(spark, table).collect())) == want
