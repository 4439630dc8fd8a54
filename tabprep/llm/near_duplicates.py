"""Near-duplicate documents by word shingles: SetSketch registers, banding, exact checks.

A document is the set of its distinct word shingles. Documents whose sets have a Jaccard
similarity of at least the threshold are linked, and linked documents form groups.

1. Every set is reduced to SetSketch registers: the exponentially spaced minima of its
   hashed elements, truncated to 16 bits. Equal sets collapse into one class right away.
2. Classes that agree in all registers of a band share a bucket. Each bucket is tied
   together through hubs instead of all its pairs.
3. A pair's similarity is estimated jointly from both sketches by likelihood. Pairs that a
   similar pair could hardly produce are dropped; all others are verified on full sets.
4. In buckets that still hold several groups, the pairs across groups are checked too: pair by
   pair in small buckets, and in blocks of full sets in large ones. So every two sets that share
   a bucket end in one group or are checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.llm.components import connected_components
from tabprep.llm.words import find_words, keys, mix, slices
from tabprep.sources.tables import load_table, work_dir

#: Bands and registers in a band. Sets of similarity 0.8 share no bucket with probability 2e-8.
BANDS, ROWS = 44, 5
#: SetSketch base, rate and largest register value.
SKETCH_BASE, SKETCH_RATE, SKETCH_TOP = 1.001, 20.0, (1 << 16) - 1
#: Pairs are dropped unverified when their registers are this many times (log) less likely
#: at the threshold than at the best similarity below it.
LOG_LIKELIHOOD_GAP = 20.0
#: Largest number of ids that are broadcast to pick documents; beyond it they are joined.
BROADCAST_IDS = 2_000_000
#: Buckets with more members than this are checked in blocks instead of as rows of pairs.
PAIRED_MEMBERS = 32
#: Set elements in one block of a large bucket.
BLOCK_ELEMENTS = 1 << 20
#: Bytes of text handled at a time.
PIECE = 1 << 19

_REGISTERS = BANDS * ROWS
_MASKS, _FACTORS = keys(_REGISTERS, 11), keys(_REGISTERS, 12) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's ``size``-word shingles.

    A text with fewer words has one element, its whole word sequence; one without words has none.
    """
    found = find_words(texts)
    words, first = found.hashes(), found.first
    places = keys(size, 21) | np.uint64(1)
    rows = max(0, len(words) - size + 1)
    shingles = mix(reduce(np.add, (words[k : k + rows] * places[k] for k in range(size)))) if rows else words[:0]
    sets = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= size:
            part = np.sort(shingles[begin : end - size + 1])
            sets.append(part[np.concatenate(([True], part[1:] != part[:-1]))])
        elif end > begin:
            short = (words[begin:end] * places[: end - begin]).sum(keepdims=True, dtype=np.uint64)
            sets.append(mix(short + np.uint64(end - begin)))
        else:
            sets.append(words[:0])
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers (uint16) of non-empty sets, one row per set.

    Register i holds ``floor(1 - log_b(min of exponential variables))``. An exponential variable
    is a monotone function of a uniform hash, so the minimum is taken on the hashes.
    """
    hashes = np.concatenate(sets)
    begins = np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = np.empty((_REGISTERS, len(sets)), dtype=np.uint64)
    for i in range(_REGISTERS):
        values = hashes ^ _MASKS[i]
        values *= _FACTORS[i]
        least[i] = np.minimum.reduceat(values, begins)
    minimum = -np.log1p(-(least.T.astype(np.float64) + 0.5) / 2.0**64) / SKETCH_RATE
    registers = np.floor(1 - np.log(np.maximum(minimum, 1e-300)) / np.log(SKETCH_BASE))
    return np.clip(registers, 0, SKETCH_TOP).astype("<u2")


def joint_log_likelihood(above: np.ndarray, below: np.ndarray, a: np.ndarray, b: np.ndarray, jaccard: np.ndarray):
    """Log-likelihood of a similarity, given how many registers of one sketch are above or below the other's.

    ``a`` and ``b`` are the sizes of the two sets.
    """
    share_a, share_b = a / (a + b), b / (a + b)
    jaccard = np.minimum(jaccard, np.minimum(share_a / share_b, share_b / share_a))

    def only(x: np.ndarray) -> np.ndarray:
        scaled = np.clip(x, 0, 1) * (SKETCH_BASE - 1) / SKETCH_BASE
        return np.clip(-np.log1p(-scaled) / np.log(SKETCH_BASE), 1e-12, 1 - 1e-12)

    p_above, p_below = only(share_a - share_b * jaccard), only(share_b - share_a * jaccard)
    equal = np.clip(1 - p_above - p_below, 1e-12, 1)
    same = _REGISTERS - above - below
    return above * np.log(p_above) + below * np.log(p_below) + same * np.log(equal)


def may_reach(registers_a, registers_b, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets with these sketches and sizes may be as similar as ``similarity``."""
    x, y = registers_a.astype(np.int32), registers_b.astype(np.int32)
    above, below = (x > y).sum(axis=1), (x < y).sum(axis=1)
    at = lambda j: joint_log_likelihood(above, below, a, b, j)
    grid = np.linspace(0, 1, 41)
    scores = np.stack([at(np.full(len(a), j)) for j in grid])
    reached = scores[grid >= similarity - 1e-9].max(axis=0)
    fits = np.minimum(a, b) >= similarity * np.maximum(a, b) - 1e-9
    return fits & (scores.max(axis=0) - reached <= LOG_LIKELIHOOD_GAP)


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have ``100 * |A & B| >= percent * |A | B|``.

    Returns (id, n_shingles, component_id, kept) with one row per input row: the set size, the
    smallest id reachable over links, and whether the row has that id. NULL, empty and blank
    texts have an empty set, link with nothing and are kept. Rows that repeat an id stand for the
    same document: their links are joined. A row with a NULL id can link others only through an
    equal text; it is kept if no row with an id shares its group. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    signed = _stored(_signatures(source, words), f"{folder}/signatures")
    classes = (
        signed.where("n_shingles > 0 and id is not null")
        .groupBy("set_key")
        .agg(F.min("id").alias("node"), F.first("n_shingles").alias("size"), F.first("registers").alias("registers"))
    )
    classes = _stored(classes, f"{folder}/classes")
    members = _stored(_crowded_buckets(classes), f"{folder}/members")
    nodes = members.select("node").distinct()
    sketches = classes.select("node", "size", "registers")
    if nodes.count() <= BROADCAST_IDS:
        nodes = F.broadcast(nodes)
    chosen = source.join(nodes, source["id"] == nodes["node"], "left_semi")
    sets = _stored(_full_sets(chosen, words), f"{folder}/sets")
    members = _stored(_comparable(members, _own_elements(sets), percent), f"{folder}/comparable")

    node_type = members.schema["node"].dataType
    groups = spark.createDataFrame([], T.StructType([T.StructField(c, node_type) for c in ("node", "component")]))
    open_buckets = _open_buckets(members, groups, f"{folder}/open-first")
    first = _stored(_pairs(open_buckets, _hubs(open_buckets), percent), f"{folder}/pairs-first")
    links = _stored(_verified(first, sketches, sets, percent), f"{folder}/links-first")
    groups = _stored(connected_components(links), f"{folder}/groups-first")

    open_buckets = _open_buckets(members, groups, f"{folder}/open-rest")
    large = open_buckets.groupBy("bucket").agg(F.count("*").alias("members"), F.sum(F.col("one.own") + F.col("one.rest")).alias("elements"))
    large = large.where(F.col("members") > PAIRED_MEMBERS)
    small = open_buckets.join(large, "bucket", "left_anti")
    rest = _pairs(small, small.withColumnRenamed("one", "other"), percent).join(first, ["a", "b"], "left_anti")
    rest = _stored(rest, f"{folder}/pairs-rest")
    found = _verified(rest, sketches, sets, percent).unionByName(_linked_in_blocks(open_buckets.join(large, "bucket"), sketches, sets, percent))
    found = _stored(found, f"{folder}/links-rest")
    if found.take(1):
        groups = _stored(connected_components(links.unionByName(found)), f"{folder}/groups-rest")

    by_set = classes.join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    by_set = by_set.groupBy("set_key").agg(F.min("component_id").alias("component_id"))
    joined = signed.join(by_set, "set_key", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows that ``near_duplicates`` keeps, with all their columns; of rows that repeat an id, one.

    Rows without an id cannot be told apart, and all stay.
    """
    folder = work_dir(docs.sparkSession, "one-per-group")
    marks = near_duplicates(docs.select(id_column, text_column).where(F.col(id_column).isNotNull()), id_column, text_column, words, percent)
    marks = marks.groupBy(F.col(id_column).alias("_id")).agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    marks = _stored(marks.where("not kept or rows > 1"), f"{folder}/marks")
    same = F.col(id_column) == F.col("_id")
    repeated = docs.join(marks.where("kept").select("_id"), same, "left_semi").dropDuplicates([id_column])
    return docs.join(marks.select("_id"), same, "left_anti").unionByName(repeated)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared working folder and read it back, so lost executors cost little."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _signatures(source: DataFrame, words: int) -> DataFrame:
    """Per row: set size, 128-bit key of the set and the sketch; the last two are NULL for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = keys(2, 31) | np.uint64(1)
        for batch in batches:
            for part in slices(batch, "text", PIECE):
                sets = shingle_sets(part["text"], words)
                full = [s for s in sets if len(s)]
                registers = iter(sketch(full)) if full else iter(())
                set_keys, sketches = [], []
                for s in sets:
                    sums = [mix(s * f).sum(dtype=np.uint64) for f in factors] if len(s) else None
                    set_keys.append(np.array(sums, dtype="<u8").tobytes() if sums else None)
                    sketches.append(next(registers).tobytes() if sums else None)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(set_keys, pa.binary()), pa.array(sketches, pa.binary())],
                    ["id", "n_shingles", "set_key", "registers"],
                )

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_shingles long, set_key binary, registers binary")


def _full_sets(source: DataFrame, words: int) -> DataFrame:
    """The sorted shingle hashes of every row as one binary value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", PIECE):
                sets = [s.astype("<u8").tobytes() for s in shingle_sets(part["text"], words)]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.binary())], ["node", "elements"])

    return source.mapInArrow(run, f"node {source.schema['id'].dataType.simpleString()}, elements binary")


def _crowded_buckets(classes: DataFrame) -> DataFrame:
    """(bucket, band, node, size) of all buckets that hold more than one node."""
    width = 2 * ROWS
    band = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * width + 1, F.lit(width))),
    )
    entries = classes.select("node", "size", F.posexplode(band).alias("band", "bucket"))
    crowded = entries.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return entries.join(crowded.select("bucket"), "bucket").distinct()


def _own_elements(sets: DataFrame) -> DataFrame:
    """(node, own): how many elements of a node's set are in no other node's set.

    Nodes that stand for several rows are left out.
    """
    kind = sets.schema["node"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                elements = [np.frombuffer(v.as_buffer(), dtype="<i8") for v in part["elements"]]
                rows = np.repeat(np.arange(len(elements)), [len(e) for e in elements])
                yield pa.RecordBatch.from_arrays([part["node"].take(pa.array(rows)), pa.array(np.concatenate(elements))], ["node", "element"])

    elements = sets.mapInArrow(run, f"node {kind}, element long")
    owned = elements.groupBy("element").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    single = sets.groupBy("node").agg(F.count("*").alias("rows")).where("rows = 1")
    return owned.groupBy("node").agg(F.count("*").alias("own")).join(single.select("node"), "node", "left_semi")


def _comparable(members: DataFrame, own: DataFrame, percent: int) -> DataFrame:
    """Members as (bucket, band, node, own, rest), without those whose own elements rule out any link."""
    own = members.join(own, "node", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    own = own.select("bucket", "band", "node", "own", (F.col("size") - F.col("own")).alias("rest"))
    return own.where(100 * F.col("rest") >= percent * (F.col("rest") + F.col("own")))


def _open_buckets(members: DataFrame, groups: DataFrame, path: str) -> DataFrame:
    """Members, with their group, of the buckets that hold more than one group."""
    member = F.struct("node", F.coalesce("component", "node").alias("component"), "own", "rest")
    grouped = members.join(groups, "node", "left").select("bucket", "band", member.alias("one"))
    mixed = grouped.groupBy("bucket").agg(F.min("one.component").alias("low"), F.max("one.component").alias("high"))
    return _stored(grouped.join(mixed.where("low < high").select("bucket"), "bucket"), path)


def _hubs(members: DataFrame) -> DataFrame:
    """(bucket, other): one member per bucket, of those with the fewest own elements.

    These are most like the others, so that a group of many copies hangs together at once.
    """
    order = F.struct("one.own", F.xxhash64("one.node", F.pmod("band", F.lit(3))))
    return members.groupBy("bucket").agg(F.min_by("one", order).alias("other"))


def _pairs(members: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs (a < b) of members and others in one bucket but different groups.

    Pairs that cannot be similar enough are left out: two sets share at most the smaller rest,
    and their union has at least both owns and the larger rest.
    """
    union = F.col("one.own") + F.col("other.own") + F.greatest("one.rest", "other.rest")
    meets = (F.col("one.component") != F.col("other.component")) & (100 * F.least("one.rest", "other.rest") >= percent * union)
    others = others.select(F.col("bucket").alias("at"), "other")
    joined = members.join(others, (F.col("bucket") == F.col("at")) & meets)
    return joined.select(F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b")).distinct()


def _linked_in_blocks(members: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different groups of large buckets, found on full sets block by block.

    A bucket is cut into blocks of bounded size, and every two blocks meet in a task of their own.
    Two sets that share several buckets are compared only in that of the lowest band.
    """
    kind = sets.schema["node"].dataType.simpleString()
    blocks = F.ceil(F.col("elements") / BLOCK_ELEMENTS).cast("int")
    own_block = F.pmod(F.xxhash64("one.node"), F.col("blocks")).cast("int")
    placed = members.withColumn("blocks", blocks).withColumn("block", own_block)
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.select("bucket", "band", "one.*", "block", met.alias("other"))
    placed = placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    rows = placed.join(sketches.select("node", "registers"), "node").join(sets, "node")

    def compare(table: pa.Table) -> pa.Table:
        block, low, high, band = (table[c].to_numpy() for c in ("block", "low", "high", "band"))
        _, component = np.unique(table["component"].to_numpy(), return_inverse=True)
        own, rest = table["own"].to_numpy(), table["rest"].to_numpy()
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), dtype="<u2").reshape(len(table), BANDS, ROWS)
        elements = [np.frombuffer(v.as_buffer(), dtype="<u8") for v in table["elements"]]
        left, right = np.flatnonzero(block == low[0]), np.flatnonzero(block == high[0])
        pairs = []
        for x in left:
            others = right[right > x] if low[0] == high[0] else right
            union = own[x] + own[others] + np.maximum(rest[x], rest[others])
            others = others[(component[others] != component[x]) & (100 * np.minimum(rest[x], rest[others]) >= percent * union)]
            if len(others) and band[0]:
                others = others[~(registers[others, : band[0]] == registers[x, : band[0]]).all(axis=2).any(axis=1)]
            if len(others):
                sizes = np.array([len(elements[y]) for y in others])
                every = np.concatenate([elements[y] for y in others])
                place = np.minimum(np.searchsorted(elements[x], every), len(elements[x]) - 1)
                common = np.add.reduceat((elements[x][place] == every).astype(np.int64), np.cumsum(sizes) - sizes)
                reached = 100 * common >= percent * (sizes + len(elements[x]) - common)
                pairs += [(x, y) for y in others[reached]]
        a, b = (pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1))
        nodes = table["node"].combine_chunks()
        return pa.table({"a": nodes.take(a), "b": nodes.take(b)})

    return rows.groupBy("bucket", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def _verified(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the similarity on their full sets."""
    kind = pairs.schema["a"].dataType.simpleString()

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), dtype="<u2").reshape(batch.num_rows, -1) for c in ("x", "y"))
                n_x, n_y = (batch[c].to_numpy(zero_copy_only=False).astype(float) for c in ("n_x", "n_y"))
                yield batch.select(["a", "b"]).filter(pa.array(may_reach(x, y, n_x, n_y, percent / 100)))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(v.as_buffer(), dtype="<u8") for v in (x, y))
                both = np.sort(np.concatenate((x, y)))
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    side = lambda table, key, *columns: table.select(F.col("node").alias(key), *columns)
    likely = (
        pairs.join(side(sketches, "a", F.col("size").alias("n_x"), F.col("registers").alias("x")), "a")
        .join(side(sketches, "b", F.col("size").alias("n_y"), F.col("registers").alias("y")), "b")
        .mapInArrow(estimate, f"a {kind}, b {kind}")
        .distinct()
    )
    return (
        likely.join(side(sets, "a", F.col("elements").alias("x")), "a")
        .join(side(sets, "b", F.col("elements").alias("y")), "b")
        .mapInArrow(verify, f"a {kind}, b {kind}")
        .distinct()
    )


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents on 4-word shingles at a similarity of 0.8."""
    return near_duplicates(load_table(spark, root, "documents"), words=4)
