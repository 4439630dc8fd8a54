"""Keyed order table: typed upsert of order puts, two physical layouts, keyed lookups, CSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.functions.text import DECIMAL_PATTERN, WHITESPACE_CLASS, strip_whitespace
from tabprep.operators import relational
from tabprep.sources import files
from tabprep.sources.tables import load_table, work_dir

KEYS = ["customer_id", "order_id"]
TABLE_COLUMNS = ["customer_id", "order_id", "order_date", "total_amount", "product_category", "quantity", "load_seq"]


def shop_orders(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "shop_orders")


def typed_puts(puts: DataFrame, *extra: str) -> DataFrame:
    """Order date as DATE from 'YYYY-MM-DD' or 'YYYY/MM/DD' (else NULL); amount as DECIMAL(12,2).

    Columns named in ``extra`` are kept as they are.
    """
    d = F.col("order_date")
    date = (
        F.when(d.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(d, F.lit("yyyy-MM-dd")))
        .when(d.rlike(r"^\d{4}/\d{2}/\d{2}$"), F.try_to_timestamp(d, F.lit("yyyy/MM/dd")))
        .cast("date")
    )
    t = strip_whitespace(F.col("total_amount"))
    amount = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(12,2)"))
    return puts.select(
        "customer_id",
        "order_id",
        date.alias("order_date"),
        amount.alias("total_amount"),
        "product_category",
        "quantity",
        "load_seq",
        *extra,
    )


def current_orders(puts: DataFrame) -> DataFrame:
    """One row per key: the put with the greatest load sequence, typed."""
    return typed_puts(relational.upsert_by_key(puts, KEYS, "load_seq")).select(*TABLE_COLUMNS)


def keyed_load(puts: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the keyed table twice: by customer (sorted by order id) and by category (sorted by date).

    Returns the two layout paths. Each write replaces its folder through the
    commit protocol, so rerunning after a stop yields the same table.
    """
    by_customer = f"{out_dir}/by_customer"
    by_category = f"{out_dir}/by_category_date"
    relational.write_clustered(current_orders(puts), by_customer, "customer_id", "order_id", partition_by_key=False)
    # the second layout is copied from the first, so the puts are reduced only once
    table = puts.sparkSession.read.parquet(by_customer)
    relational.write_clustered(table, by_category, "product_category", "order_date", partition_by_key=True)
    return by_customer, by_category


def orders_keyed_load_query(spark: SparkSession, root: str) -> DataFrame:
    by_customer, _ = keyed_load(shop_orders(spark, root), work_dir(spark, "orders"))
    return spark.read.parquet(by_customer).select(*TABLE_COLUMNS)


def orders_by_customer_query(spark: SparkSession, root: str, customer_id: str = "C001") -> DataFrame:
    """Every current order of one customer, ascending by order id.

    The customer is part of the key, so only this customer's puts are read and reduced.
    """
    table = current_orders(shop_orders(spark, root).where(F.col("customer_id") == customer_id))
    return relational.key_lookup(table, "customer_id", customer_id, "order_id").select(*TABLE_COLUMNS)


def orders_by_category_dates_query(
    spark: SparkSession, root: str, category: str = "Electronics", lo: str = "2024-05-27", hi: str = "2024-06-29"
) -> DataFrame:
    """Current orders of one category within an inclusive date range, from the category layout."""
    _, by_category = keyed_load(shop_orders(spark, root), work_dir(spark, "orders"))
    table = spark.read.parquet(by_category)
    out = relational.key_range_lookup(
        table, "product_category", category, "order_date", F.lit(lo).cast("date"), F.lit(hi).cast("date"),
        tie_break=["customer_id", "order_id"],
    )
    return out.select(*TABLE_COLUMNS)


_AMOUNT = f"regexp_replace(total_amount, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"
_TYPED = f"""CASE WHEN regexp_matches(order_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(order_date, '^\\d{{4}}/\\d{{2}}/\\d{{2}}$') THEN CAST(try_strptime(order_date, '%Y/%m/%d') AS DATE)
       END AS order_date,
       CASE WHEN regexp_matches({_AMOUNT}, '{DECIMAL_PATTERN}') THEN CAST({_AMOUNT} AS DECIMAL(12,2)) END AS total_amount"""
ORDERS_KEYED_LOAD_SQL = f"""
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, order_id ORDER BY load_seq DESC) AS rn
                          FROM shop_orders) WHERE rn = 1)
SELECT customer_id, order_id, {_TYPED}, product_category, quantity, load_seq
FROM w
"""
ORDERS_BY_CUSTOMER_SQL = f"SELECT * FROM ({ORDERS_KEYED_LOAD_SQL}) WHERE customer_id = 'C001' ORDER BY order_id"
ORDERS_BY_CATEGORY_DATES_SQL = (
    f"SELECT * FROM ({ORDERS_KEYED_LOAD_SQL}) WHERE product_category = 'Electronics' "
    "AND order_date BETWEEN DATE '2024-05-27' AND DATE '2024-06-29' ORDER BY order_date, customer_id, order_id"
)


ORDER_CHANGE_HISTORY_SQL = f"""
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY load_seq) AS copy FROM shop_orders) WHERE copy = 1),
t AS (SELECT customer_id, order_id, load_seq, loaded_at, {_TYPED}, product_category, quantity FROM p)
SELECT customer_id, order_id, CAST(row_number() OVER o AS INTEGER) AS version, load_seq, loaded_at AS valid_from,
       lead(loaded_at) OVER o AS valid_to, order_date, total_amount, product_category, quantity,
       total_amount - lag(total_amount) OVER o AS amount_change, CAST(quantity AS BIGINT) - lag(quantity) OVER o AS quantity_change
FROM t WINDOW o AS (PARTITION BY customer_id, order_id ORDER BY load_seq)
"""


def order_history(puts: DataFrame) -> DataFrame:
    """Every put of each order as a numbered version with its period of validity and its changes.

    Puts delivered again count once. An order with very many versions is numbered in ranges.
    """
    once = typed_puts(puts.dropDuplicates(["load_seq"]), "loaded_at")
    ranges = relational.sorted_ranges(once, KEYS, ["load_seq"])
    values = F.struct("total_amount", "quantity")
    summary = ranges.groupBy(*KEYS, "_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min_by("loaded_at", "load_seq").alias("_first"), F.max_by(values, "load_seq").alias("_last")
    )
    parts = Window.partitionBy(*KEYS).orderBy("_part")
    summary = summary.select(
        *KEYS,
        "_part",
        (F.sum("_size").over(parts) - F.col("_size")).alias("_earlier"),
        F.lead("_first").over(parts).alias("_next"),
        F.lag("_last").over(parts).alias("_previous"),
    )
    here = Window.partitionBy(*KEYS, "_part").orderBy("load_seq")
    previous = F.coalesce(F.lag(values).over(here), F.col("_previous"))
    versions = relational.with_split_groups(ranges, KEYS, summary)
    return versions.withColumn("_before", previous).select(
        *KEYS,
        (F.row_number().over(here) + F.coalesce("_earlier", F.lit(0))).cast("int").alias("version"),
        "load_seq",
        F.col("loaded_at").alias("valid_from"),
        F.coalesce(F.lead("loaded_at").over(here), F.col("_next")).alias("valid_to"),
        "order_date",
        "total_amount",
        "product_category",
        "quantity",
        (F.col("total_amount") - F.col("_before.total_amount")).cast("decimal(13,2)").alias("amount_change"),
        (F.col("quantity").cast("bigint") - F.col("_before.quantity")).alias("quantity_change"),
    )


def order_change_history_query(spark: SparkSession, root: str) -> DataFrame:
    """All versions of all orders, of which the keyed table holds only the last."""
    return order_history(shop_orders(spark, root))


CATEGORY_MONTH_SALES_SQL = f"""
SELECT lower(product_category) AS category, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n_orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue
FROM ({ORDERS_KEYED_LOAD_SQL}) GROUP BY ALL
"""


def category_month_sales(orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per lower-cased category and month; missing ones form their own groups."""
    return orders.groupBy(
        F.lower("product_category").alias("category"), F.trunc("order_date", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )


def category_month_sales_query(spark: SparkSession, root: str) -> DataFrame:
    """Sales of the current orders, so that a corrected or repeated put counts once."""
    return category_month_sales(current_orders(shop_orders(spark, root)))


# NULL marker of the CSV round trip: Spark reads an empty quoted field as NULL, so
# NULL is written as \N to keep empty text and NULL apart.
CSV_NULL = "\\N"


def csv_roundtrip(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write headered CSV (``mode`` 'overwrite' or 'error') and read it back under the frame's schema."""
    files.write_csv(df, path, header=True, mode=mode, null_value=CSV_NULL)
    return files.scan_csv_typed(df.sparkSession, path, df.schema, header=True, nan_value="NaN", null_value=CSV_NULL)


def csv_write_roundtrip_query(spark: SparkSession, root: str) -> DataFrame:
    return csv_roundtrip(shop_orders(spark, root), work_dir(spark, "orders-csv") + "/orders_csv", mode="overwrite")


CSV_WRITE_ROUNDTRIP_SQL = "SELECT * FROM shop_orders"
