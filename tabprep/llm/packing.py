"""Packing token sequences of fixed capacity, with as little room left over as possible.

Pieces of equal length are interchangeable, so the packing is planned on the number of pieces per
length: a table as long as the capacity, however many documents there are. The plan takes the
longest length first and looks up its exact complement among single lengths, sums of two and sums
of three, as far as enough pieces are left. What no combination fills exactly goes by best fit.
The pieces then find their places by their number within their length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tabprep.llm.words import slices
from tabprep.sources.tables import load_table, work_dir

CAPACITY = 2048
#: Words whose token ids a worker process remembers, and their characters together.
REMEMBERED_WORDS, REMEMBERED_CHARACTERS = 400_000, 1 << 23
#: Bytes of text tokenized at a time.
PIECE = 1 << 19


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space and never join words across it.

    Every distinct word goes through the tokenizer once; texts are put together from those ids.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        """Keep no word but the empty one, which has no ids."""
        self.places: dict[str, int] = {"": 0}
        self.characters = 0
        self.begins, self.counts = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Remember new words and return their places."""
        encoding = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0] + [len(w) + 1 for w in words[:-1]])
        word = np.searchsorted(starts, np.array([s for s, _ in encoding.offsets], np.int64), side="right") - 1
        counts = np.bincount(word, minlength=len(words))
        places = np.arange(len(self.begins), len(self.begins) + len(words))
        self.characters += int(starts[-1]) + len(words[-1])
        self.places.update(zip(words, places.tolist()))
        self.begins = np.concatenate((self.begins, len(self.ids) + np.cumsum(counts) - counts))
        self.counts = np.concatenate((self.counts, counts))
        self.ids = np.concatenate((self.ids, np.array(encoding.ids, np.uint32)))
        return places

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.fill_null("")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            # The tokenizer lowers case and parts words from punctuation itself; doing it first leaves fewer distinct words.
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z0-9])([.,;:!?]+)(\s|$)", r"\1 \2\3")
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        if len(self.places) > REMEMBERED_WORDS or self.characters > REMEMBERED_CHARACTERS:
            self._forget()
        known = np.fromiter(map(self.places.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(known < 0)
        if len(new):
            known[new] = self._learn(distinct[new].tolist())
        place = known[words.indices.to_numpy()]
        counts = self.counts[place]
        ends = np.cumsum(counts)
        every = self.ids[np.repeat(self.begins[place] - (ends - counts), counts) + np.arange(counts.sum())]
        limits = np.concatenate(([0], ends))[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return [every[a:b] for a, b in zip(limits[:-1], limits[1:])]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its words for the later tasks of the same worker process."""
    return WordTokenizer(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids): the tokens of every document, cut only where longer than ``capacity``.

    ``ids`` holds unsigned 32-bit little-endian numbers, and each document ends with ``end_id``. NULL
    and empty texts have that one token. Repeated rows give their pieces each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer)
        for batch in batches:
            for part in slices(batch, "text", PIECE):
                rows: list[tuple[int, int, np.ndarray]] = []
                for k, ids in enumerate(encode(part["text"])):
                    ids = np.append(ids, np.uint32(end_id))
                    rows += [(k, s, ids[s : s + capacity]) for s in range(0, len(ids), capacity)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"].take(pa.array([r[0] for r in rows], pa.int64())),
                        pa.array([r[1] // capacity for r in rows], pa.int32()),
                        pa.array([r[1] for r in rows], pa.int64()),
                        pa.array([len(r[2]) for r in rows], pa.int64()),
                        pa.array([r[2].astype("<u4").tobytes() for r in rows], pa.binary()),
                    ],
                    ["id", "piece", "start", "length", "ids"],
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column)


def _complement(counts: np.ndarray, gap: int) -> list[int] | None:
    """Available lengths, at most three, that add up to ``gap``; with the longest possible first one."""
    if counts[gap]:
        return [gap]
    there = counts > 0
    first = np.arange(gap - 1, 0, -1)
    pairs = there[first] & there[gap - first] & ((2 * first != gap) | (counts[first] > 1))
    if pairs.any():
        a = int(first[pairs.argmax()])
        return [a, gap - a]
    for a in first[there[first]].tolist():
        left = counts.copy()
        left[a] -= 1
        rest = gap - a
        second = np.arange(min(a, rest - 1), (rest - 1) // 2, -1)
        fits = (left[second] > 0) & (left[rest - second] > 0) & ((2 * second != rest) | (left[second] > 1))
        if fits.any():
            b = int(second[fits.argmax()])
            return [a, b, rest - b]
    return None


def plan_packing(lengths: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths, each with the number of sequences filled by it; every piece is used once."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in lengths.items():
        counts[length] = count
    plan = []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            pattern, gap = [longest], capacity - longest
            while gap:
                found = _complement(counts, gap)
                if found is None:
                    fitting = np.flatnonzero(counts[: gap + 1])
                    if not len(fitting):
                        break
                    found = [int(fitting[-1])]
                for length in found:
                    counts[length] -= 1
                pattern += found
                gap = capacity - sum(pattern)
            used, times = np.unique(pattern, return_counts=True)
            more = int((counts[used] // times).min())
            counts[used] -= more * times
            plan.append((pattern, 1 + more))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_column: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies in sequences of at most ``capacity``.

    Sequences have no gaps and are numbered from 0. Lengths must be from 1 to ``capacity``. Other
    columns stay, but for two named like the new ones. No piece is dropped or repeated.
    """
    spark = pieces.sparkSession
    kept = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*kept.schema.fields, T.StructField("_task", T.IntegerType()), T.StructField("_number", T.LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the pieces of each length within the task."""
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch[length_column].to_numpy(zero_copy_only=False)
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            numbers = np.empty(len(lengths), np.int64)
            numbers[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=capacity + 1)
            extra = [pa.array(np.full(len(lengths), task, np.int32)), pa.array(numbers)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names=schema.names)

    path = f"{work_dir(spark, 'packing')}/numbered"
    kept.mapInArrow(number, schema).write.parquet(path)
    numbered = spark.read.schema(schema).parquet(path)
    length = F.col(length_column).cast("int").alias("_length")
    per_task = numbered.groupBy("_task", length).agg(F.count("*").alias("n"))
    totals = {row["_length"]: row["n"] for row in per_task.groupBy("_length").agg(F.sum("n").alias("n")).collect()}

    places, used, sequence = [], dict.fromkeys(totals, 0), 0
    for pattern, count in plan_packing(totals, capacity):
        offset = 0
        for size in pattern:
            places.append((size, used[size], used[size] + count, sequence - used[size], offset))
            used[size] += count
            offset += size
        sequence += count
    plan = spark.createDataFrame(places, "_at int, _from long, _to long, _shift long, offset long")

    before = F.sum("n").over(Window.partitionBy("_length").orderBy("_task")) - F.col("n")
    starts = per_task.select(F.col("_task").alias("_of"), F.col("_length"), before.alias("_before"))
    joined = numbered.join(starts, (F.col("_task") == F.col("_of")) & (F.col(length_column) == F.col("_length")))
    rank = F.col("_before") + F.col("_number")
    placed = joined.join(F.broadcast(plan), (F.col("_length") == F.col("_at")) & (rank >= F.col("_from")) & (rank < F.col("_to")))
    return placed.select(*kept.columns, (rank + F.col("_shift")).alias("sequence_id"), "offset")


def packed_documents_query(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens.

    ``tokenizer`` is the path of a tokenizer file; without it, ``word_bpe_49k.json`` in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(load_table(spark, root, "documents"), tokenizer)
    packed = pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
