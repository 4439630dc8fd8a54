"""Scoring texts with a byte model by context-tree weighting.

A byte is eight binary decisions. For every decision, a tree of contexts (the last 0, 1, 2, ...
bytes) counts what followed in the training texts. Each context estimates its decision by
Krichevsky-Trofimov counts, and the weighted mixture over all depths decides how far to trust longer
contexts. The result is the probability of a text, and so its code length in bits per byte.

The model has one row per byte run that occurs, so it grows with the texts and stays a distributed
table. To score texts, the most frequent runs, of which there is a fixed number, go to every task;
a text's other runs are looked up by a join.

Texts are modelled as lower-case words joined by one space and closed by a line feed, which makes
the probability that of the same words that a word model scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.words import find_words, slices
from tabprep.sources.tables import load_table, work_dir

#: Bytes of context that the deepest estimates see, 6 at most.
DEPTH = 5
#: The tree is fitted in parts, one for each pair of bytes that ends a context.
SPLIT = 2
#: Text bytes handled at a time, and distinct runs and words that a task counts before it hands them on.
PIECE, COUNTED = 1 << 20, 1 << 21
#: Largest number of runs and words that every task gets to know.
FREQUENT = 1 << 20


# ---- byte runs and words of texts ---------------------------------------------------


def normal_form(texts: pa.Array) -> pa.Array:
    """Lower-case words (A-Z only) joined by single spaces; NULL becomes the empty text."""
    spaced = pc.replace_substring_regex(texts.fill_null(""), "[ \t\n\v\f\r]+", " ")
    return pc.ascii_lower(pc.ascii_trim(spaced, " "))


def byte_runs(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of the texts with the ``depth`` bytes before it, packed into one number.

    Returns the numbers, where each text begins, and which places count: after the line feed that
    closes a text come ``depth`` - 1 more, which only part it from the next text.
    """
    closed = pc.binary_join_element_wise(texts.cast(pa.large_string()), pa.scalar("\n" * depth, pa.large_string()), pa.scalar("", pa.large_string()))
    offsets = np.frombuffer(closed.buffers()[1], dtype=np.int64)[closed.offset : closed.offset + len(closed) + 1]
    data = np.frombuffer(closed.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    whole = np.concatenate((np.full(depth, 10, dtype=np.uint8), data))
    runs = np.zeros(len(data), dtype=np.int64)
    for k in range(depth + 1):
        runs = (runs << 8) | whole[k : k + len(data)]
    counts = np.ones(len(data), dtype=bool)
    for k in range(1, depth):
        counts[offsets[1:] - k] = False
    return runs, offsets, counts


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words as negative numbers, apart from byte runs, and where each text's words begin."""
    words = find_words(texts)
    return words.hashes().view(np.int64) | np.int64(-(1 << 63)), words.first


def count_runs(rows: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(key, n): the byte runs and words of all texts, and how often they occur in texts not ``held_out``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def merged() -> pa.RecordBatch:
            keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            n = np.bincount(place, weights=np.concatenate([n for _, n in found]), minlength=len(keys))
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n.astype(np.int64))], ["key", "n"])

        for batch in batches:
            for part in slices(batch, "text", PIECE):
                texts, trains = normal_form(part["text"]), ~part["held_out"].to_numpy(zero_copy_only=False)
                runs, offsets, counts = byte_runs(texts, depth)
                words, first = word_keys(texts)
                for keys, weights in ((runs[counts], np.repeat(trains, np.diff(offsets))[counts]), (words, np.repeat(trains, np.diff(first)))):
                    codes, distinct = pd.factorize(keys)
                    found.append((distinct, np.bincount(codes, weights=weights, minlength=len(distinct))))
                    size += len(distinct)
                if size > 4 * COUNTED:
                    part = merged()
                    found, size = [(part["key"].to_numpy(), part["n"].to_numpy())], part.num_rows
                    if size > COUNTED:
                        yield part
                        found, size = [], 0
        if found:
            yield merged()

    return rows.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


# ---- the model ----------------------------------------------------------------------


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series at x + 7."""
    y = x + 7
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - sum(np.log(x + k) for k in range(7))


def _own(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability of a context's own counts under the Krichevsky-Trofimov estimator."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


class Level:
    """The contexts of one length, for decisions with the same bits before them.

    ``node`` packs a context and those bits. ``weighted`` is the log-probability of all that followed
    the context, over every depth from here on; ``share`` is how much of it the context itself explains.
    """

    def __init__(self, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None = None):
        self.node, self.place = np.unique(node, return_inverse=True)
        self.zeros, self.ones = (np.bincount(self.place, weights=w, minlength=len(self.node)) for w in (zeros, ones))
        self.weighted, self.share = _own(self.zeros, self.ones), np.ones(len(self.node))
        if longer is not None:
            gain = np.bincount(self.place, weights=longer, minlength=len(self.node)) - self.weighted
            self.share = np.exp(-np.logaddexp(0, gain))
            self.weighted = self.weighted + np.logaddexp(0, gain) - np.log(2)

    def shorter(self, depth: int) -> Level:
        """The level of contexts that keep the last ``depth`` bytes."""
        return Level(self.node & ((1 << 8 * (depth + 1)) - 1), self.zeros, self.ones, self.weighted)

    def mix(self, settled: np.ndarray, left: np.ndarray, zero: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Carry the mixture on from the shorter contexts: what is settled, what is left to longer ones.

        The third part is the probability of a 0 bit if no longer context is known. A context that
        was never seen takes that of the shorter one.
        """
        seen = self.zeros + self.ones > 0
        own = (self.zeros + 0.5) / (self.zeros + self.ones + 1)
        settled, left = np.where(seen, settled + left * self.share * own, zero), np.where(seen, left * (1 - self.share), 0.0)
        return settled, left, settled + left * own


def _levels(first: Level, high: int, low: int) -> list[Level]:
    """The levels from depth ``high``, which is given, down to depth ``low``."""
    levels = [first]
    for depth in range(high - 1, low - 1, -1):
        levels.append(levels[-1].shorter(depth))
    return levels


def _deepest(key: np.ndarray, n: np.ndarray, step: int) -> tuple[Level, np.ndarray]:
    """The longest contexts of decision number ``step`` of each run's last byte, and the bits decided on."""
    byte = key & 255
    bit = (byte >> (7 - step)) & 1
    node = (key - byte) | (1 << step) | (byte >> (8 - step))
    return Level(node, n * (1 - bit), n * bit), bit


def run_scores(runs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(key, value): log10 probability of each run's last byte after the bytes before it.

    ``runs`` (key, n) holds each run once, with its number in the training texts. Runs that never
    occur there may be asked for with ``n`` = 0. A part of the tree has at most 256 ** (depth - 1)
    runs; the contexts of up to ``SPLIT`` bytes, which bind the parts together, are one small table.
    """
    ending = F.shiftright("key", 8).bitwiseAND((1 << 8 * SPLIT) - 1)
    runs = runs.select("key", "n", ending.alias("ending"))

    def lower(part: pa.Table) -> pa.Table:
        key, n = part["key"].to_numpy(), part["n"].to_numpy()
        tops = [_levels(_deepest(key, n, step)[0], depth, SPLIT)[-1] for step in range(8)]
        columns = [np.concatenate([getattr(top, name) for top in tops]) for name in ("node", "zeros", "ones", "weighted", "share")]
        return pa.table(dict(zip(("node", "zeros", "ones", "weighted", "share"), columns)))

    def upper(part: pa.Table) -> pa.Table:
        part = part.sort_by("node")
        first = Level(part["node"].to_numpy(), part["zeros"].to_numpy(), part["ones"].to_numpy())
        first.weighted, first.share = part["weighted"].to_numpy(), part["share"].to_numpy()
        levels = _levels(first, SPLIT, 0)
        size = len(levels[-1].node)
        mixed = levels[-1].mix(np.zeros(size), np.ones(size), np.full(size, 0.5))
        for longer, level in zip(levels[-2::-1], levels[:0:-1]):
            mixed = longer.mix(*(m[level.place] for m in mixed))
        return pa.table([first.node >> 8, first.node, *mixed], ["ending", "node", "settled", "left", "zero"])

    def score(part: pa.Table, above: pa.Table) -> pa.Table:
        key, n, above = part["key"].to_numpy(), part["n"].to_numpy(), above.sort_by("node")
        total, nodes = np.zeros(len(key)), above["node"].to_numpy()
        for step in range(8):
            first, bit = _deepest(key, n, step)
            levels = _levels(first, depth, SPLIT)
            top = np.searchsorted(nodes, levels[-1].node)
            mixed = [above[name].to_numpy()[top] for name in ("settled", "left", "zero")]
            for longer, level in zip(levels[-2::-1], levels[:0:-1]):
                mixed = longer.mix(*(m[level.place] for m in mixed))
            zero = mixed[2][first.place]
            total += np.log10(np.where(bit == 0, zero, 1 - zero))
        return pa.table({"key": key, "value": total})

    tops = runs.groupBy("ending").applyInArrow(lower, "node long, zeros double, ones double, weighted double, share double")
    bound = tops.groupBy().applyInArrow(upper, "ending long, node long, settled double, left double, zero double")
    return runs.groupBy("ending").cogroup(bound.groupBy("ending")).applyInArrow(score, "key long, value double")


# ---- scoring documents --------------------------------------------------------------


def _frequent(scores: DataFrame) -> pa.Table:
    """The runs and words of the highest frequency classes that together have at most ``FREQUENT`` rows."""
    magnitude = F.floor(F.log2(F.col("n") + 1))
    sizes = dict(scores.groupBy(magnitude.alias("magnitude")).count().collect())
    total, least = 0, max(sizes, default=0) + 1
    for value in sorted(sizes, reverse=True):
        total += sizes[value]
        if total > FREQUENT:
            break
        least = value
    return scores.where(magnitude >= least).select("key", "value").toArrow()


def score_documents(docs: DataFrame, held_out: Column, depth: int = DEPTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a word model and a context tree, both learnt from the texts not ``held_out``.

    Returns per document: its id, held_out, n_tokens (words and one end), n_known (tokens that occur in
    training texts), train_tokens (all tokens of training texts), base_score (log10 probability under
    smoothed word frequencies), score (log10 probability under the context tree) and bits_per_byte.
    NULL and blank texts hold only the end; where ``held_out`` is NULL the text is used for training.
    Repeated rows count and are scored one by one. Without training texts every bit is an even chance.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).cast("string").alias("text"))
    folder = work_dir(spark, "language-model")
    count_runs(rows, depth).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    runs, words = counts.where("key >= 0"), counts.where("key < 0")
    total, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ends = rows.where("not held_out").count()
    total, distinct = total + ends, distinct + (ends > 0)

    run_scores(runs, depth).join(runs, "key").unionByName(words.withColumn("value", F.col("n").cast("double"))).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    shared = spark.sparkContext.broadcast(_frequent(scores))
    per_text = ("row", "doc_id", "held_out", "words", "bytes", "known", "base", "score")
    id_kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {id_kind}, held_out boolean, words long, bytes long, known long, base double, score double, key long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, row = shared.value, TaskContext.get().partitionId() << 40
        index, values = pd.Index(table["key"].to_numpy()), np.append(table["value"].to_numpy(), 0.0)

        def sums(of: np.ndarray, first: np.ndarray) -> np.ndarray:
            before = np.concatenate((np.zeros(1, of.dtype), of[:0]))
            out, some = np.repeat(before, len(first) - 1), np.diff(first) > 0
            if some.any():
                out[some] = np.add.reduceat(of, first[:-1][some])
            return out

        for batch in batches:
            for part in slices(batch, "text", PIECE):
                texts = normal_form(part["text"])
                keys, offsets, valid = byte_runs(texts, depth)
                place = np.full(len(keys), -1)
                place[valid] = index.get_indexer(keys[valid])
                score, rare = sums(values[place], offsets), np.flatnonzero(valid & (place < 0))
                names, first = word_keys(texts)
                place = index.get_indexer(names)
                seen, rare_names = values[place], np.flatnonzero(place < 0)
                base = np.where(place < 0, 0.0, np.log10((seen + 1) / (total + distinct + 1)))
                here = row + np.arange(part.num_rows)
                columns = [np.diff(first), np.diff(offsets) - (depth - 1), sums((seen > 0).astype(np.int64), first), sums(base, first), score]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(here), part["doc_id"], part["held_out"], *map(pa.array, columns), pa.nulls(len(here), pa.int64())], [*per_text, "key"]
                )
                owner = np.concatenate((np.searchsorted(offsets, rare, side="right"), np.searchsorted(first, rare_names, side="right"))) - 1
                asked = np.concatenate((keys[rare], names[rare_names]))
                empty = [pa.nulls(len(asked), part.schema.field(name).type) for name in ("doc_id", "held_out")]
                empty += [pa.nulls(len(asked), t) for t in [pa.int64()] * 3 + [pa.float64()] * 2]
                yield pa.RecordBatch.from_arrays([pa.array(here[owner]), *empty, pa.array(asked)], [*per_text, "key"])
                row += part.num_rows

    rows.mapInArrow(run, schema).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored").where("key is null").drop("key")
    asked = spark.read.parquet(f"{folder}/scored").where("key is not null").select("row", "key")

    smoothed = F.log10((F.col("value") + 1) / F.lit(float(total + distinct + 1)))
    word = F.col("key") < 0
    rest = asked.join(scores.select("key", "value"), "key").groupBy("row").agg(
        F.sum(F.when(word, 0.0).otherwise(F.col("value"))).alias("rest_score"),
        F.sum(F.when(word, smoothed).otherwise(0.0)).alias("rest_base"),
        F.count(F.when(word & (F.col("value") > 0), 1)).alias("rest_known"),
    )
    none = F.lit(0)
    score = F.col("score") + F.coalesce("rest_score", none)
    end = float(np.log10((ends + 1) / (total + distinct + 1)))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + F.coalesce("rest_known", none) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest_base", none) + end).alias("base_score"),
        score.alias("score"),
        (-score / float(np.log10(2)) / F.col("bytes")).alias("bits_per_byte"),
    )


def document_scores_query(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, by models that one in seven of them was kept from."""
    docs = load_table(spark, root, "documents")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
