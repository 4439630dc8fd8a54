"""I-Match fingerprints: hashes of a text's mid-frequency terms over randomised lexicon subsets.

The lexicon holds the terms whose document frequency lies in a band: neither so common that every
text has them, nor so rare that one typo changes the set. A text's sorted distinct lexicon terms
are hashed once for every subset of the lexicon. The subsets keep 1, 1/2, 1/4, ... of the terms,
several times each, so that texts that differ in few terms still agree in most small subsets.
How far the agreement reaches up to the large subsets tells how many terms differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.words import NOT_ALPHANUMERIC, find_words, keys, mix, slices
from tabprep.sources.tables import load_table, work_dir

#: Share of all documents that a lexicon term is in. With t distinct terms in a text on average, the
#: lexicon has at most t / LEAST_SHARE terms, whatever the number of documents.
LEAST_SHARE, MOST_SHARE = 0.0005, 0.2
#: Subset sizes (1, 1/2, 1/4, ...) and subsets of each size.
LEVELS, COPIES = 12, 6
#: Distinct terms that a task counts before it hands them on.
COUNTED_TERMS = 1 << 21
#: Terms that may be named to every task as worth counting; beyond that all terms are counted.
NAMED_TERMS = 1 << 21

_SUBSETS = keys(COPIES, 51)
_PRESENT_BITS = 22


def document_frequencies(docs: DataFrame, text_column: str = "text", only: np.ndarray | None = None, share: float = 0.0) -> DataFrame:
    """(term, docs): in how many texts each hashed term occurs, summed per task before the shuffle.

    With ``only``, a sorted array of terms, no others are counted. With ``share``, a task leaves out
    terms that fewer than this share of its own texts have.
    """
    wanted = None if only is None else docs.sparkSession.sparkContext.broadcast(only)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts, texts = np.empty(0, np.uint64), np.empty(0, np.int64), 0

        def often() -> pa.RecordBatch:
            kept = counts >= share * texts
            return _counted(terms[kept], counts[kept])

        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part["text"], NOT_ALPHANUMERIC)
                found = np.concatenate([np.empty(0, np.uint64), *_distinct(words.hashes(), words.first)])
                if wanted is not None:
                    found = found[_among(found, wanted.value)]
                terms, place = np.unique(np.concatenate((terms, found)), return_inverse=True)
                counts = np.bincount(place, weights=np.concatenate((counts, np.ones(len(found)))), minlength=len(terms))
                texts += part.num_rows
                if len(terms) > COUNTED_TERMS:
                    yield often()
                    terms, counts, texts = terms[:0], counts[:0], 0
        yield often()

    rows = docs.select(F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))


def _among(terms: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which terms are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(terms), dtype=bool)
    return known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms


def _counted(terms: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts.astype(np.int64))], ["term", "docs"])


def _distinct(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of every text."""
    out = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        part = np.sort(hashes[begin:end])
        out.append(part[np.concatenate((part[:1] == part[:1], part[1:] != part[:-1]))])
    return out


def build_lexicon(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """The sorted hashes of all terms in the frequency band; their number has a fixed bound.

    A term that a share of all texts have is also in that share of the texts of at least one task.
    So the tasks first name the terms that are frequent among their own texts, and only these are
    counted exactly.
    """
    total = docs.count()
    band = (F.col("docs") >= max(2, LEAST_SHARE * total)) & (F.col("docs") <= max(2, MOST_SHARE * total))
    named = _terms(document_frequencies(docs, text_column, share=LEAST_SHARE).limit(NAMED_TERMS + 1))
    return _terms(document_frequencies(docs, text_column, named if len(named) <= NAMED_TERMS else None).where(band))


def _terms(rows: DataFrame) -> np.ndarray:
    return np.sort(rows.select("term").toArrow()["term"].to_numpy().astype(np.int64).view(np.uint64))


class Fingerprinter:
    """Fingerprints of texts over one lexicon.

    A fingerprint is a row of 16-bit numbers: two for the number of lexicon terms, two for all
    terms of the text, in the lexicon or not, and one for every subset.
    """

    def __init__(self, lexicon: np.ndarray):
        self.lexicon = lexicon
        self.present = np.zeros(1 << _PRESENT_BITS, dtype=bool)
        self.present[lexicon >> np.uint64(64 - _PRESENT_BITS)] = True

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = find_words(texts, NOT_ALPHANUMERIC)
        terms = _distinct(words.hashes(), words.first)
        out = np.zeros((len(terms), 4 + LEVELS * COPIES), dtype=np.uint16)
        full = np.array([len(t) > 0 for t in terms], dtype=bool)
        if not full.any():
            return out
        every = np.concatenate(terms)
        begins = np.cumsum([0] + [len(t) for t in terms if len(t)])[:-1]
        kept = self.present[every >> np.uint64(64 - _PRESENT_BITS)]
        some = np.flatnonzero(kept)
        if len(self.lexicon):
            place = np.minimum(np.searchsorted(self.lexicon, every[some]), len(self.lexicon) - 1)
            kept[some] = self.lexicon[place] == every[some]
        codes = mix(every + np.uint64(1))
        counts = np.add.reduceat(kept.astype(np.int64), begins)
        whole = np.add.reduceat(codes, begins)
        columns = [counts & 0xFFFF, counts >> 16, whole >> np.uint64(48), (whole >> np.uint64(32)) & np.uint64(0xFFFF)]
        for subset in _SUBSETS:
            draw = mix(every ^ subset)
            values = np.where(kept, codes ^ draw, np.uint64(0))
            for level in range(LEVELS):
                if level:
                    values[draw >= np.uint64(1 << (64 - level))] = 0
                columns.append(np.add.reduceat(values, begins) >> np.uint64(48))
        out[full] = np.stack(columns, axis=1).astype(np.uint16)
        return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity (0 to 1) of the lexicon terms behind two rows of fingerprints.

    Texts without lexicon terms are alike (1) if all their terms are the same, else not at all (0).
    """
    sizes = [(x[:, 0] + (x[:, 1].astype(np.float64) * 65536)) for x in (a, b)]
    total = sizes[0] + sizes[1]
    same = (a[:, 4:] == b[:, 4:]).reshape(len(a), COPIES, LEVELS).sum(axis=1)
    share = np.linspace(0, 1, 101)
    differ = total[:, None] * share[None, :]
    best = np.full(len(a), -np.inf)
    chosen = np.zeros(len(a))
    score = np.zeros_like(differ)
    for level in range(LEVELS):
        agree = np.clip((1 - 0.5**level) ** differ if level else (differ < 0.5).astype(float), 1e-9, 1 - 1e-9)
        score += same[:, level, None] * np.log(agree) + (COPIES - same[:, level, None]) * np.log(1 - agree)
    if len(a):
        best = score.argmax(axis=1)
        chosen = (1 - share[best]) / (1 + share[best])
    equal = (a == b).all(axis=1)
    return np.where(equal, 1.0, np.where(total == 0, 0.0, np.minimum(chosen, 1.0)))


def _hex(rows: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in rows]


def fingerprint(docs: DataFrame, lexicon: np.ndarray, text_column: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every text, in hexadecimal, as the column ``into``.

    Equal texts have equal fingerprints. NULL, empty and wordless texts have that of no terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("string")
    def prints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        take = Fingerprinter(shared.value)
        for column in columns:
            parts = slices(pa.RecordBatch.from_arrays([column], ["text"]), "text")
            yield pa.array([h for part in parts for h in _hex(take(part["text"]))], pa.string())

    return docs.withColumn(into, prints(F.col(text_column).cast("string")))


_RESULT = (
    "doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _edited(texts: list[str], following: list[str]) -> list[str]:
    """Texts whose last half is replaced by the start of the following text."""
    return [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(texts, following)]


def compare_with_edits(docs: DataFrame, lexicon: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How well fingerprints recognise an edited text and tell the next document apart.

    The edited text keeps the first half of a document; the rest comes from the start of the next
    one by descending id (after the last: the first). Rows that repeat an id follow each other in
    the order of their texts; rows without an id come last. Documents are sorted in ranges, and
    only the first and last document of a range leave it, to meet their neighbours.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(lexicon)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    result = _RESULT.format(kind=kind)

    def compare(ids: pa.Array, texts: list[str], following: list[str], own, after, take: Fingerprinter) -> pa.RecordBatch:
        edited = _edited(texts, following)
        changed = take(pa.array(edited, pa.string()))
        columns = [
            ids, pa.array([len(t) for t in texts], pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(_hex(own), pa.string()), pa.array(_hex(changed), pa.string()), pa.array(likeness(own, changed)), pa.array(likeness(own, after)),
        ]
        return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in result.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        take, held, blank = Fingerprinter(shared.value), None, None

        def edge(row: pa.RecordBatch, side: int) -> pa.RecordBatch:
            empty = [pa.nulls(1, f.type) for f in blank.schema][1:]
            return pa.RecordBatch.from_arrays([row["doc_id"], *empty, pa.array([side], pa.int32()), row["text"]], [*blank.schema.names, "side", "text"])

        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                if blank is None:
                    none = take(part["text"].slice(0, 0))
                    blank = compare(part["doc_id"].slice(0, 0), [], [], none, none, take)
                    yield edge(part.slice(0, 1), 0)
                whole = part if held is None else pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
                texts = whole["text"].to_pylist()
                if len(texts) > 1:
                    prints = take(whole["text"])
                    done = compare(whole["doc_id"].slice(0, len(texts) - 1), texts[:-1], texts[1:], prints[:-1], prints[1:], take)
                    extra = [pa.nulls(done.num_rows, pa.int32()), pa.nulls(done.num_rows, pa.string())]
                    yield pa.RecordBatch.from_arrays([*done.columns, *extra], [*done.schema.names, "side", "text"])
                held = whole.slice(len(texts) - 1, 1)
        if held is not None:
            yield edge(held, 1)

    folder = work_dir(spark, "fingerprints")
    order = F.col("doc_id").desc_nulls_last()
    ranges = rows.repartitionByRange(order).sortWithinPartitions(order, "text")
    ranges.mapInArrow(run, f"{result}, side int, text string").write.option("compression", "zstd").parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")

    sequence = Window.orderBy(order, "side")
    edges = compared.where("side is not null").select("doc_id", "side", "text")
    first = F.first("text").over(sequence.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    met = edges.withColumn("after", F.coalesce(F.lead("text").over(sequence), first)).where("side = 1")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        take = Fingerprinter(shared.value)
        for batch in batches:
            texts, after = batch["text"], batch["after"]
            yield compare(batch["doc_id"], texts.to_pylist(), after.to_pylist(), take(texts), take(after), take)

    return compared.where("side is null").drop("side", "text").unionByName(met.select("doc_id", "text", "after").mapInArrow(finish, result))


def fingerprints_query(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    docs = load_table(spark, root, "documents").select("doc_id", "text")
    return compare_with_edits(docs, build_lexicon(docs))
