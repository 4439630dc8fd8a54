"""Exact top-k search by inner product over a vector-approximation file.

Vectors are stored in blocks, each with a coarse copy: every component as one of 256 cells. The
cells bound a vector's score from both sides. The search reads all coarse copies first and gets,
for every query, a score that its kth result surely reaches. Then it reads exact vectors, those
with the best bounds first, until no unread vector can enter the result. Queries and vectors meet
block by block, so neither side has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.sources.tables import load_table, work_dir

#: Vectors in a block, and queries in a block.
BLOCK, QUERIES = 2048, 512
#: Exact vectors read at a time for one query.
READ = 64
#: Largest size of all queries together that is sent to every task.
BROADCAST_BYTES = 10 << 20

_BLOCK_TYPE = "block long, size int, ids binary, low binary, step binary, cells binary, exact binary"


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of one length each, with their ids, cells and cell bounds, as (id, vector) comes in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: dict[int, tuple[list, list]] = {}

        def block(size: int) -> pa.RecordBatch:
            nonlocal number
            ids, parts = waiting.pop(size)
            exact = np.stack(parts)
            low = exact.min(axis=0).astype(np.float64)
            step = np.maximum((exact.max(axis=0) - low) / 255, 1e-9)
            cells = np.clip(np.floor((exact - low) / step), 0, 255).astype(np.uint8)
            number += 1
            values = [np.array(ids, np.int64), low, step, cells, exact]
            columns = [pa.array([number], pa.int64()), pa.array([size], pa.int32())]
            return pa.RecordBatch.from_arrays([*columns, *(pa.array([v.tobytes()], pa.binary()) for v in values)], names)

        names = [c.split()[0] for c in _BLOCK_TYPE.split(", ")]
        for batch in batches:
            lists = batch["vector"]
            values, ends = lists.values.to_numpy(zero_copy_only=False).astype(np.int64), lists.offsets.to_numpy()
            for k, key in enumerate(batch["id"].to_pylist()):
                vector = values[ends[k] : ends[k + 1]]
                ids, parts = waiting.setdefault(len(vector), ([], []))
                ids.append(key)
                parts.append(vector)
                if len(ids) == rows:
                    yield block(len(vector))
        for size in list(waiting):
            yield block(size)

    return vectors.mapInArrow(run, _BLOCK_TYPE)


def _bounds(queries: np.ndarray, row: dict, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of every query (rows) with every vector (columns) of a block."""
    low, step = (np.frombuffer(row[c], np.float64) for c in ("low", "step"))
    floor = low + np.frombuffer(row["cells"], np.uint8).reshape(-1, size) * step
    wanted = queries.astype(np.float64)
    plus, minus = np.maximum(wanted, 0), np.minimum(wanted, 0)
    least = floor @ wanted.T + minus @ step
    slack = 1 + 1e-9 * np.abs(least)
    return (least - slack).T, (least + np.abs(wanted) @ step + slack).T if len(wanted) else least.T


def _own(query_ids: np.ndarray, row: dict) -> np.ndarray:
    return query_ids[:, None] == np.frombuffer(row["ids"], np.int64)[None, :]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "id", vector_column: str = "vector") -> DataFrame:
    """The ``k`` vectors of highest inner product for every query, found exactly.

    Both tables hold long ids and arrays of integers, whose inner products fit into 64 bits. Returns
    (query_id, rank, id, score) with ranks from 1 and ties to the smaller id; a query with fewer
    partners gets them all. A vector meets queries of its own length only, and never one with its own
    id. Rows with a NULL id, a NULL vector or a NULL component take no part. Repeated rows count
    each: as separate results, and as queries with separate answers. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "vector-search")

    def stored(table: DataFrame, rows: int, name: str, parts: int = 0) -> DataFrame:
        table = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector"))
        table = table.where("id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
        if parts:
            table = table.repartition(parts)
        _blocks(table, rows).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = stored(vectors, BLOCK, "vectors")
    asked = stored(queries, QUERIES, "queries", 1 + queries.count() // QUERIES)
    asked = asked.select(F.col("block").alias("query_block"), F.col("size").alias("query_size"), F.col("ids").alias("query_ids"), F.col("exact").alias("query"))

    def query_rows(row: dict) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["query"], np.int64).reshape(-1, row["size"])

    def best_floors(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        joined = np.concatenate((a, b), axis=1)
        return -np.partition(-joined, k - 1, axis=1)[:, :k]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ids, wanted = query_rows(row)
                least, _ = _bounds(wanted, row, row["size"])
                least[_own(ids, row)] = -np.inf
                before = floors.get(row["query_block"], np.full((len(ids), k), -np.inf))
                floors[row["query_block"]] = best_floors(before, least)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(floors), pa.int64()), pa.array([f.tobytes() for f in floors.values()], pa.binary())], ["query_block", "floors"]
        )

    def surely(table: pa.Table) -> pa.Table:
        merged = None
        for floors in table["floors"].to_pylist():
            floors = np.frombuffer(floors, np.float64).reshape(-1, k)
            merged = floors if merged is None else best_floors(merged, floors)
        return pa.table({"query_block": table["query_block"][:1], "reached": pa.array([merged[:, k - 1].tobytes()], pa.binary())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                query_ids, wanted = query_rows(row)
                reached = np.frombuffer(row["reached"], np.float64)
                ids, exact = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["exact"], np.int64).reshape(-1, row["size"])
                _, most = _bounds(wanted, row, row["size"])
                most[_own(query_ids, row)] = -np.inf
                out: list[tuple[int, int, int, int]] = []
                for q, highest in enumerate(most):
                    near = np.flatnonzero((highest >= reached[q]) & (highest > -np.inf))
                    near = near[np.argsort(-highest[near], kind="stable")]
                    found: list[tuple[int, int]] = []
                    for start in range(0, len(near), READ):
                        if len(found) == k and highest[near[start]] < -found[-1][0]:
                            break
                        some = near[start : start + READ]
                        scores = exact[some] @ wanted[q]
                        found = sorted(found + list(zip((-scores).tolist(), ids[some].tolist())))[:k]
                    out += [(int(query_ids[q]), q, key, -score) for score, key in found]
                columns = [pa.array([o[c] for o in out], pa.int64()) for c in range(4)]
                blocks = pa.array([row["query_block"]] * len(out), pa.int64())
                yield pa.RecordBatch.from_arrays([blocks, *columns], ["query_block", "query_id", "place", "id", "score"])

    asked_bytes = asked.agg(F.sum(F.length("query") + F.length("query_ids"))).first()[0] or 0

    def met(rows: DataFrame, asked: DataFrame) -> DataFrame:
        """Every block of vectors with every block of queries of its length."""
        same = F.col("size") == F.col("query_size")
        if asked_bytes <= BROADCAST_BYTES:
            return rows.join(F.broadcast(asked), same)
        # most vectors have the same length, so their blocks are dealt out and meet copies of the queries
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        copies = asked.withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        dealt = rows.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
        return dealt.join(copies.hint("merge"), same & (F.col("part") == F.col("query_part"))).drop("part", "query_part")

    floors = met(blocks.select("size", "ids", "low", "step", "cells"), asked).mapInArrow(scan, "query_block long, floors binary")
    reached = floors.groupBy("query_block").applyInArrow(surely, "query_block long, reached binary")
    reached.write.parquet(f"{folder}/reached")
    asked = asked.join(spark.read.parquet(f"{folder}/reached"), "query_block")
    found = met(blocks.drop("block"), asked).mapInArrow(read, "query_block long, query_id long, place long, id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_block", "place").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors by inner product for every hundredth embedding.

    Components become ``floor(1024 * x)``; vectors with missing or non-finite ones take no part.
    """
    rows = load_table(spark, root, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    rows = rows.where("not exists(x, v -> v is null or isnan(v) or abs(v) = double('infinity'))")
    whole = rows.select(F.col("vec_id").alias("id"), F.transform("x", lambda v: F.floor(v * 1024).cast("long")).alias("vector"))
    found = top_k(whole, whole.where("id % 100 = 0"), 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
