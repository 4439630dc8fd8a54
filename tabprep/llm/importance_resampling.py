"""Resampling documents towards a target text by importance weights of hashed word features.

Features are the single words and pairs of neighbouring words of a text, hashed into buckets. A
bucket that is more frequent in the target than in the documents has a positive gain; the weight of
a document is its mean gain, and a Gumbel draw on top of the weights picks documents without
replacement.

A line break never lies inside a word, so texts are cut into lines. The features of a distinct line
are counted once and multiplied by its occurrences in the whole corpus; only the pairs that reach
from one line to the next are counted where they stand.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.words import NOT_ALPHANUMERIC, find_words, keys, mix, slices
from tabprep.sources.tables import cut_lineage, load_table, work_dir

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Bytes of text that a task handles at a time.
PIECE = 1 << 20

#: Longer words are hashed one by one.
_SHORT = 40
_BYTE_STEPS = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)
_ONES = np.uint32(0xFFFFFFFF)


def _append(state: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    """The CRC register after one more byte."""
    return _BYTE_STEPS[(state ^ byte) & np.uint32(255)] ^ (state >> np.uint32(8))


def _zero_tables() -> np.ndarray:
    """``tables[n, k, b]``: what byte k of a CRC, with value b, becomes after n zero bytes."""
    values = np.arange(256, dtype=np.uint32)
    now = np.stack([values << np.uint32(8 * k) for k in range(4)])
    out = [now]
    for _ in range(_SHORT):
        now = _append(now, 0)
        out.append(now)
    return np.stack(out)


_ZEROS = _zero_tables()


class Checksums:
    """CRC-32 of words and of word pairs, given as byte spans of lower-case text."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.ends = data, starts, ends
        self.sizes = ends - starts
        self.single = np.empty(len(starts), dtype=np.uint32)
        order = np.argsort(-np.minimum(self.sizes, _SHORT + 1).astype(np.int8), kind="stable")
        for i in order[: int((self.sizes > _SHORT).sum())].tolist():
            self.single[i] = zlib.crc32(data[starts[i] : ends[i]])
        order = order[int((self.sizes > _SHORT).sum()) :]
        begin, size = starts[order], self.sizes[order]
        state = np.full(len(order), _ONES)
        active = len(order)
        for k in range(_SHORT):
            active = int(np.searchsorted(-size[:active], -k, side="left"))
            if not active:
                break
            state[:active] = _append(state[:active], data[begin[:active] + k])
        self.single[order] = state ^ _ONES

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """CRC-32 of the words ``left`` and ``right``, joined by one space."""
        head = _append(self.single[left] ^ _ONES, 0x20) ^ _ONES
        size = np.minimum(self.sizes[right], _SHORT)
        out = self.single[right].copy()
        for k in range(4):
            out ^= _ZEROS[size, k, (head >> np.uint32(8 * k)) & np.uint32(255)]
        for i in np.flatnonzero(self.sizes[right] > _SHORT).tolist():
            out[i] = zlib.crc32(self.data[self.starts[right[i]] : self.ends[right[i]]], int(head[i]))
        return out


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``begin[i]:end[i]``, one range after the other."""
    sizes = end - begin
    shift = np.repeat(begin - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) if len(sizes) else begin
    return shift + np.arange(len(shift))


class Lines:
    """The lines of some texts that hold words, each distinct one known by its first occurrence."""

    def __init__(self, texts: pa.Array):
        words = find_words(texts, NOT_ALPHANUMERIC)
        self.first, self.starts, self.ends = words.first, words.starts, words.ends
        upper = (words.data >= 65) & (words.data <= 90)
        self.data = words.data + upper.astype(np.uint8) * np.uint8(32)
        # a line begins at the start of a text and after every line feed
        edges = np.union1d(words.offsets[:-1], np.flatnonzero(words.data == 10) + 1)
        line = np.searchsorted(edges, words.starts, side="right")
        self.begin = np.flatnonzero(np.concatenate((line[:1] == line[:1], line[1:] != line[:-1])))
        self.end = np.concatenate((self.begin[1:], [len(line)]))[: len(self.begin)]
        self.text = np.searchsorted(words.first, self.begin, side="right") - 1
        hashes = words.hashes()
        place = np.arange(len(hashes)) - np.repeat(self.begin, self.end - self.begin)
        ordered = mix(hashes ^ mix(place.astype(np.uint64) + keys(1, 91)))
        codes = np.add.reduceat(ordered, self.begin) if len(self.begin) else ordered
        _, self.kept, self.which, self.times = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)

    def between(self) -> tuple[np.ndarray, np.ndarray]:
        """Line numbers whose last word meets the first word of the next line of the same text."""
        upper = np.flatnonzero(self.text[1:] == self.text[:-1])
        return upper, upper + 1

    def checksums(self, words: np.ndarray) -> Checksums:
        return Checksums(self.data, self.starts[words], self.ends[words])

    def meeting(self) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of the pairs between lines, and the text of each."""
        upper, lower = self.between()
        sums = self.checksums(np.concatenate((self.end[upper] - 1, self.begin[lower])))
        count = np.arange(len(upper))
        return sums.pairs(count, count + len(upper)) % BUCKETS, self.text[upper]

    def inside(self) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of the features inside the distinct lines, and the number of the line of each."""
        begin, end = self.begin[self.kept], self.end[self.kept]
        line = np.repeat(np.arange(len(begin)), end - begin)
        sums = self.checksums(_ranges(begin, end))
        left = np.flatnonzero(line[1:] == line[:-1])
        return np.concatenate((sums.single, sums.pairs(left, left + 1))) % BUCKETS, np.concatenate((line, line[left]))


def bucket_counts(texts: DataFrame, text_column: str = "text") -> np.ndarray:
    """How often the features of each bucket occur in all texts; NULL and wordless texts have none."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text", PIECE):
                found = Lines(part["text"])
                totals += np.bincount(found.meeting()[0], minlength=BUCKETS)
                begin, end = found.starts[found.begin[found.kept]], found.ends[found.end[found.kept] - 1]
                distinct = [found.data[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist())]
                columns = [pa.array(distinct, pa.binary()), pa.nulls(len(distinct), pa.int32()), pa.array(found.times, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["line", "bucket", "n"])
        yield pa.RecordBatch.from_arrays([pa.nulls(BUCKETS, pa.binary()), *_filled(totals)], ["line", "bucket", "n"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            known = batch.filter(pa.compute.is_valid(batch["bucket"]))
            np.add.at(totals, known["bucket"].to_numpy(), known["n"].to_numpy())
            for part in slices(batch.filter(pa.compute.is_valid(batch["line"])), "line", PIECE):
                found = Lines(part["line"].cast(pa.string()))
                buckets, line = found.inside()
                times = np.bincount(found.which, weights=part["n"].to_numpy()[found.text], minlength=len(found.kept))
                totals += np.bincount(buckets, weights=times[line], minlength=BUCKETS).astype(np.int64)
        yield pa.RecordBatch.from_arrays(_filled(totals), ["bucket", "n"])

    rows = texts.select(F.col(text_column).cast("string").alias("text"))
    distinct = rows.mapInArrow(lines, "line binary, bucket int, n long").groupBy("line", "bucket").agg(F.sum("n").alias("n"))
    counted = distinct.mapInArrow(features, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in counted.collect():
        out[row["bucket"]] = row["n"]
    return out


def _filled(totals: np.ndarray) -> list[pa.Array]:
    return [pa.array(np.arange(BUCKETS), pa.int32()), pa.array(totals, pa.int64())]


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the source."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = [((t + 1) * all_source) / ((s + 1) * all_target) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_features, weight): the floored mean gain of each text's features, 0 without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", PIECE):
                found = Lines(part["text"])
                buckets, line = found.inside()
                per_line = np.zeros(len(found.kept), dtype=np.int64)
                np.add.at(per_line, line, gains[buckets])
                total = np.zeros(part.num_rows, dtype=np.int64)
                np.add.at(total, found.text, per_line[found.which])
                buckets, text = found.meeting()
                np.add.at(total, text, gains[buckets])
                count = np.maximum(2 * np.diff(found.first) - 1, 0)
                weight = total // np.maximum(count, 1)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(count), pa.array(weight)], ["doc_id", "n_features", "weight"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``LEAST_WORDS`` words, those likest to the target first.

    Returns one row per document: doc_id, n_features, weight, score (weight plus Gumbel noise that
    depends on seed and id alone) and rank, from 1 in the order of scores, NULL for those not drawn.
    Ties go to the smaller id, a missing id last. NULL and wordless texts get the weight 0 and are
    never drawn; repeated rows are documents of their own. An empty target only smooths the gains.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, text_column))
    path = f"{work_dir(spark, 'resampling')}/weights"
    weigh(docs, gains, id_column, text_column).write.parquet(path)
    weights = spark.read.parquet(path)

    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    long_enough = F.col("n_features") >= 2 * LEAST_WORDS - 1
    scored = weights.withColumn("score", F.col("weight") + noise.cast("long"))
    wanted = weights.where(long_enough).count() * percent // 100

    # rank in ranges: the place within a range plus the sizes of the ranges before it
    order = [long_enough.desc(), F.desc("score"), F.col("doc_id").asc_nulls_last()]
    place = F.monotonically_increasing_id()
    ranges = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(ranges.withColumn("place", place).withColumn("part", F.shiftright("place", 33)))
    parts = placed.groupBy("part").agg(F.min("place").alias("lowest"), F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    parts = parts.select("part", (before - F.col("lowest") + 1).alias("shift"))
    rank = F.col("place") + F.col("shift")
    ranked = placed.join(F.broadcast(parts), "part").withColumn("rank", F.when(rank <= wanted, rank))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn towards the texts of the benchmark."""
    return resample(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))
