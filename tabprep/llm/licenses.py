"""License notices in texts: MinHash bands over overlapping windows, then exact containment.

A text is cut into blocks as long as a notice, and every two neighbouring blocks form a window, so
that each occurrence lies whole in one window. A window retrieves a notice when it holds enough of
the shingles that give the notice's MinHash values: as many as a copy with the least share must
have. Ranges of the notice's own length then slide over the window, and the exact share of the
notice's word shingles in a range decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.license_notices import NOTICES
from tabprep.llm.words import NOT_ALPHANUMERIC, Words, find_words, keys, mix, slices
from tabprep.sources.tables import load_table

#: Words in a shingle, MinHash bands of one value each, and the share of a notice that must be there.
SHINGLE, BANDS, CONTAINMENT = 3, 24, 0.8

_FACTORS = keys(BANDS, 61) | np.uint64(1)


def _shingles(words: Words) -> np.ndarray:
    """The shingle that starts at every word; those near the end of a text run into the next one."""
    hashes = np.concatenate((words.hashes(), np.zeros(SHINGLE - 1, np.uint64)))
    rows = len(hashes) - SHINGLE + 1
    return mix(sum(hashes[k : k + rows] * f for k, f in enumerate(keys(SHINGLE, 62) | np.uint64(1))))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each value in the sorted array ``known``, or -1."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def _distinct(place: np.ndarray, length: int) -> np.ndarray:
    """How many different elements (not -1) every range of ``length`` holds, by its start."""
    at = np.flatnonzero(place >= 0)
    order = np.argsort(place[at], kind="stable")
    same = np.flatnonzero(np.diff(place[at][order]) == 0)
    last = np.full(len(at), -1)
    last[order[same + 1]] = at[order[same]]
    size = len(place) + 1
    opened = np.bincount(np.maximum(np.maximum(last + 1, at - length + 1), 0), minlength=size)
    return np.cumsum(opened - np.bincount(at + 1, minlength=size))[:-1]


def _occurrences(place: np.ndarray, size: int, least: float) -> Iterator[tuple[int, int, int]]:
    """(first, last, different elements) of each copy of a notice in a window.

    ``place`` holds the position in the notice of every shingle, or -1. Ranges of the notice's own
    length come first; longer ones then find copies with words put in between. A range starts where
    most of its shingles place the start of the notice, not in the middle of a repeated one.
    """
    place = np.concatenate((np.full(size, -1), place))
    for length in (size, 2 * size):
        while True:
            at = np.flatnonzero(place >= 0)
            votes = np.bincount(at - place[at], minlength=len(place)) * (_distinct(place, length) >= least)
            if not votes.any():
                break
            start = int(votes.argmax())
            inside = start + np.flatnonzero(place[start : start + length] >= 0)
            first, last = int(inside[0]), int(inside[-1])
            seen = set(place[inside].tolist())
            for step in (1, -1):
                edge = last if step > 0 else first
                at = edge + step
                while 0 <= at < len(place) and abs(at - edge) <= SHINGLE + 1 and place[at] not in seen:
                    if place[at] >= 0 and (place[at] - place[edge]) * step < 0:
                        break
                    if place[at] >= 0:
                        seen.add(int(place[at]))
                        edge = at
                    at += step
                first, last = (first, edge) if step > 0 else (edge, last)
            yield first - size, last - size, len(seen)
            place[first : last + 1] = -1


class NoticeIndex:
    """Notices with their lengths, shingle sets and the shingles that give their MinHash values."""

    def __init__(self, notices: dict[str, str | tuple[str, ...]]):
        self.notices: list[tuple[str, int, np.ndarray, np.ndarray, np.ndarray]] = []
        for name, texts in notices.items():
            for text in (texts,) if isinstance(texts, str) else texts:
                words = find_words(pa.array([text]), NOT_ALPHANUMERIC)
                count = len(words.starts) - SHINGLE + 1
                if count < 1:
                    raise ValueError(f"the notice {name} has fewer than {SHINGLE} words")
                elements, position = np.unique(_shingles(words)[:count], return_index=True)
                self.notices.append((name, count, elements, position, np.unique([elements[(elements * f).argmin()] for f in _FACTORS])))
        self.sampled = np.unique(np.concatenate([sampled for *_, sampled in self.notices]))

    def search(self, words: Words) -> list[tuple[int, str, float, int, int]]:
        """(text, notice, containment, first word, end word) of every occurrence, without overlaps."""
        shingles = _shingles(words)
        lengths = np.diff(words.first)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        inner = np.arange(len(rows)) - words.first[rows]
        hits = np.flatnonzero((_among(shingles, self.sampled) >= 0) & (inner <= lengths[rows] - SHINGLE))
        values = shingles[hits]
        order = np.argsort(values, kind="stable")
        ordered = values[order]
        found = []
        for name, size, elements, position, sampled in self.notices:
            least = CONTAINMENT * len(elements)
            low, high = np.searchsorted(ordered, sampled), np.searchsorted(ordered, sampled, side="right")
            # A copy lacks at most the other elements, so it holds at least this many of the sampled ones.
            needed = max(1, len(sampled) - int(len(elements) - least + 1e-9))
            if np.count_nonzero(high > low) < needed:
                continue
            at = hits[np.concatenate([order[a:b] for a, b in zip(low, high)])]
            block = at - inner[at] % size
            windows, counts = np.unique(np.concatenate((block, block[inner[block] >= size] - size)), return_counts=True)
            for start in windows[counts >= needed].tolist():
                row = int(rows[start])
                end = min(start + 2 * size, int(words.first[row + 1]) - SHINGLE + 1)
                if end - start < least:
                    continue
                place = _among(shingles[start:end], elements)
                if np.count_nonzero(place >= 0) >= least:
                    for first, last, count in _occurrences(np.where(place >= 0, position[place], -1), size, least - 1e-9):
                        found.append((row, name, count / len(elements), start + first, start + last + SHINGLE, count - least))
        found.sort(key=lambda f: (f[0], -f[5], -f[2], f[3], f[1]))
        kept: list[tuple[int, str, float, int, int]] = []
        taken: dict[int, list[tuple[int, int]]] = {}
        for row, name, share, start, end, _ in found:
            spans = taken.setdefault(row, [])
            if all(end <= s or start >= e for s, e in spans):
                spans.append((start, end))
                kept.append((row, name, share, start, end))
        return sorted(kept, key=lambda f: (f[0], f[3]))


def scan_licenses(docs: DataFrame, notices: dict[str, str | tuple[str, ...]] = NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, license, containment, start, end): one row per license notice in a text.

    Where notices overlap, the one with the most shingles beyond the share that it needs counts. Case
    and punctuation do not matter. ``start`` and ``end`` are code points. NULL, empty and very short
    texts give no rows; repeated rows give theirs each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part["text"], NOT_ALPHANUMERIC)
                found = index.search(words)
                spans = []
                for row, _, _, start, end in found:
                    begin = words.offsets[row]
                    points = [int(((words.data[begin:x] & 0xC0) != 0x80).sum()) for x in (words.starts[start], words.ends[end - 1])]
                    spans.append(points)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"].take(pa.array([f[0] for f in found], pa.int64())),
                        pa.array([f[1] for f in found], pa.string()),
                        pa.array([f[2] for f in found], pa.float64()),
                        pa.array([s[0] for s in spans], pa.int64()),
                        pa.array([s[1] for s in spans], pa.int64()),
                    ],
                    ["id", "license", "containment", "start", "end"],
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, license string, containment double, start long, end long").withColumnRenamed("id", id_column)


def licenses_query(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in the documents, with its place."""
    return scan_licenses(load_table(spark, root, "documents"))
