"""Toxic spans and document scores from a linear-chain conditional random field.

Every word of a text is tagged as toxic or not. A word's features are hashes of the whole word,
of its first and of its last bytes, so that unseen forms of a known stem are recognised. The
chain's forward-backward marginals give the offending spans, and a small logistic model turns
them into a score for the document.

Labels mark whole documents. Words get theirs from them: in a toxic document, those words are
toxic whose features occur in toxic documents far more often than chance allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.samples import hashed_sample
from tabprep.llm.words import NOT_ALPHANUMERIC, Words, find_words, hash_spans, keys, slices
from tabprep.sources.tables import load_table

#: Largest number of labelled documents that a model is fitted on, picked by a hash of their id.
TRAINING_DOCS = 5000
#: Hashed feature weights of a model.
WEIGHTS = 1 << 18
#: Bytes at a word's start and end that make a feature.
PREFIXES, SUFFIXES = (3, 4, 5), (4,)
#: Share of toxic documents, and log-likelihood gain over chance, that make a feature toxic.
TOXIC_SHARE, TOXIC_EVIDENCE = 0.9, 11.0
#: Passes over the training words, step size and pull of the weights towards 0.
STEPS, STEP_SIZE, DECAY = 20, 0.5, 1e-4
#: Training cuts long texts into chains of so many words, which it fits side by side.
CHAIN = 256
#: Bytes of text scored at a time; a task needs some 25 times as much memory.
PIECE = 1 << 20

_KINDS = keys(1 + len(PREFIXES) + len(SUFFIXES), 41)


@dataclass
class ToxicityModel:
    """Word weights, the 2 x 2 transition scores and the logistic model of document scores."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    document: np.ndarray


def word_features(words: Words) -> np.ndarray:
    """Weight indices of every word, one column per feature."""
    ends = words.ends
    columns = [words.hashes()]
    columns += [hash_spans(words.data, words.starts, np.minimum(words.starts + k, ends)) for k in PREFIXES]
    columns += [hash_spans(words.data, np.maximum(ends - k, words.starts), ends) for k in SUFFIXES]
    return np.stack([((c ^ kind) % np.uint64(WEIGHTS)).astype(np.int32) for c, kind in zip(columns, _KINDS)], axis=1)


def messages(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds that each word is toxic by the words up to it, and by those after it (forward-backward).

    ``scores`` holds the log-odds of single words; the words of text i are ``first[i]:first[i + 1]``.
    All texts advance by one word at a time together.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    (clean_clean, clean_toxic), (toxic_clean, toxic_toxic) = np.exp(transitions)
    odds = np.exp(np.clip(scores, -30, 30))
    forward, after = np.empty_like(odds), np.ones_like(odds)
    ratio = np.ones(0)
    for t in range(steps):
        now = begins[: active[t]] + t
        if not t:
            ratio = np.ones(len(now))
        else:
            ratio = ratio[: active[t]]
            ratio = (clean_toxic + toxic_toxic * ratio) / (clean_clean + toxic_clean * ratio)
        ratio = forward[now] = odds[now] * ratio
    ratio = np.ones(len(begins))
    for t in range(steps - 2, -1, -1):
        n = active[t + 1]
        later = begins[:n] + t + 1
        ratio[:n] = odds[later] * after[later]
        after[later - 1] = (toxic_clean + toxic_toxic * ratio[:n]) / (clean_clean + clean_toxic * ratio[:n])
    return forward, after


def marginals(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic, given its text's other words."""
    forward, after = messages(scores, first, transitions)
    joint = forward * after
    return joint / (1 + joint)


def document_features(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: 1, the log of the expected toxic words, and the largest marginal."""
    lengths = np.diff(first)
    out = np.zeros((len(lengths), 3))
    out[:, 0] = 1
    full = lengths > 0
    if full.any():
        out[full, 1] = np.log1p(np.add.reduceat(toxic, first[:-1][full]))
        out[full, 2] = np.maximum.reduceat(toxic, first[:-1][full])
    return out


def _toxic_words(kinds: np.ndarray, kind: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Which words of the training texts count as toxic; word i has the features ``kinds[kind[i]]``."""
    base = labels.mean()
    marked = np.zeros(len(kind), dtype=bool)
    for feature in kinds.T:
        column = feature[kind]
        pairs = np.unique(rows.astype(np.int64) * WEIGHTS + column)
        seen = np.bincount(pairs % WEIGHTS, minlength=WEIGHTS)
        toxic = np.bincount(pairs % WEIGHTS, weights=labels[pairs // WEIGHTS], minlength=WEIGHTS)
        share = np.clip(toxic / np.maximum(seen, 1), 1e-9, 1 - 1e-9)
        gain = seen * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
        marked |= ((share >= TOXIC_SHARE) & (gain >= TOXIC_EVIDENCE))[column]
    return marked & (labels[rows] == 1)


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Fit a model on texts and their 0/1 labels.

    Half of the texts train the word weights, the others the document scores. Without texts of
    both classes the model gives every document the share of toxic labels (0 without labels).
    """
    model = ToxicityModel(np.zeros(WEIGHTS, np.float32), -6.0, np.zeros((2, 2)), np.zeros(3))
    share = labels.mean() if len(labels) else 0.0
    model.document[0] = np.log((share + 1e-6) / (1 - share + 1e-6))
    if not 0 < share < 1:
        return model
    words = find_words(texts, NOT_ALPHANUMERIC)
    rows = np.repeat(np.arange(len(labels), dtype=np.int32), np.diff(words.first))
    # features are kept once per distinct word, in the order of the text
    _, one, kind = np.unique(words.hashes(), return_index=True, return_inverse=True)
    order = np.argsort(one)
    place = np.empty(len(one), dtype=np.int32)
    place[order] = np.arange(len(one), dtype=np.int32)
    kind, one = place[kind], one[order]
    kinds = word_features(Words(words.data, words.starts[one], words.ends[one], words.first, words.offsets))
    target = _toxic_words(kinds, kind, rows, labels).astype(np.float64)

    used = np.diff(words.first, append=words.first[-1])[: len(labels)] > 0
    trains = np.arange(len(labels)) % 2 == 0
    in_training = trains[rows]
    total = max(1, int(in_training.sum()))
    inside = in_training[1:] & (rows[1:] == rows[:-1])
    chains = np.unique(np.concatenate((words.first, words.first[rows] + (np.arange(len(rows)) - words.first[rows]) // CHAIN * CHAIN)))
    weights, squares = np.zeros(WEIGHTS), np.full(WEIGHTS, 1e-6)
    for _ in range(STEPS):
        scores = weights[kinds].sum(axis=1)[kind] + model.bias
        toxic = marginals(scores, chains, model.transitions)
        error = np.where(in_training, target - toxic, 0.0)
        slope = np.zeros(WEIGHTS)
        by_kind = np.bincount(kind, weights=error, minlength=len(kinds))
        for column in kinds.T:
            slope += np.bincount(column, weights=by_kind, minlength=WEIGHTS)
        slope -= DECAY * total * weights * (slope != 0) / 100
        squares += slope**2
        weights += STEP_SIZE * slope / np.sqrt(squares)
        model.bias += 0.5 * np.sign(error.sum()) * min(1.0, abs(error.sum()) / max(1.0, target.sum()))
        for i, j in ((0, 1), (1, 0), (1, 1)):
            side = lambda x, k: x if k else 1 - x
            gap = side(target[:-1], i) * side(target[1:], j) - side(toxic[:-1], i) * side(toxic[1:], j)
            model.transitions[i, j] += 0.5 * np.clip(gap[inside].sum() / max(1.0, target.sum()), -1, 1)
    model.weights = weights.astype(np.float32)
    toxic = marginals(model.weights[kinds].sum(axis=1)[kind] + model.bias, words.first, model.transitions)
    held = (~trains | ~used) if (~trains).any() and 0 < labels[~trains].mean() < 1 else np.ones(len(labels), bool)
    x, y = document_features(toxic, words.first)[held], labels[held]
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ model.document, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        step = np.linalg.solve(curve, x.T @ (y - p) - 0.1 * model.document)
        model.document += step / max(1.0, np.abs(step).max())
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> ToxicityModel:
    """Fit a model on the documents of at most ``TRAINING_DOCS`` labels, the same ones on every run.

    The chosen labels are few enough to go to every task, so that no text is moved to be joined. Rows
    with a NULL id, text or label are left out.
    """
    marks = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("label")).where("_id is not null and label is not null")
    chosen = F.broadcast(hashed_sample(marks, "_id", TRAINING_DOCS))
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("text")).where("text is not null")
    table = hashed_sample(rows.join(chosen, "_id").select("text", "label"), "text", TRAINING_DOCS).toArrow().combine_chunks()
    texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    return fit(texts, (table["label"].to_numpy() > 0).astype(np.float64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score, spans) per row: the toxicity from 0 to 1, and the toxic spans as code points.

    Only the text is read. Neighbouring toxic words form one span. NULL, empty and wordless texts
    have no spans and a low score. Repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for part in slices(batch, "text", PIECE):
                words = find_words(part["text"], NOT_ALPHANUMERIC)
                logit, toxic = _logits(fitted, words)
                spans = _spans(words, toxic >= 0.5)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30)))), pa.array(spans, _SPANS)], ["id", "score", "spans"]
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"id {kind}, score double, spans array<struct<start: int, end: int>>")
    return scored.withColumnRenamed("id", id_column)


def without_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns; NULL and empty texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = slices(pa.RecordBatch.from_arrays([column], ["text"]), "text", PIECE)
            logits = [_logits(shared.value, find_words(part["text"], NOT_ALPHANUMERIC))[0] for part in parts]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([np.empty(0), *logits]), -30, 30))))

    text = F.col(text_column).cast("string")
    return docs.where((F.coalesce(F.length(text), F.lit(0)) == 0) | (score(text) < limit))


def _logits(model: ToxicityModel, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of every text, and the marginals of its words."""
    scores = model.weights[word_features(words)].sum(axis=1, dtype=np.float64) + model.bias
    toxic = marginals(scores, words.first, model.transitions)
    return document_features(toxic, words.first) @ model.document, toxic


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _spans(words: Words, toxic: np.ndarray) -> list[list[dict]]:
    spans: list[list[dict]] = [[] for _ in words.offsets[1:]]
    at = np.flatnonzero(toxic)
    row = np.searchsorted(words.first, at, side="right") - 1
    points: dict[int, np.ndarray] = {}
    last = -2
    for word, i in zip(at.tolist(), row.tolist()):
        begin = words.offsets[i]
        if i not in points:
            points = {i: np.cumsum((words.data[begin : words.offsets[i + 1]] & 0xC0) != 0x80)}
        start, end = (int(points[i][x]) for x in (words.starts[word] - begin, words.ends[word] - begin - 1))
        if word == last + 1 and spans[i]:
            spans[i][-1]["end"] = end
        else:
            spans[i].append({"start": start - 1, "end": end})
        last = word
    return spans


def toxicity_scores_query(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    The documents with ``crc32(doc_id) % 5 = 0`` are held out from training.
    """
    docs = load_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = load_table(spark, root, "labels").where(~held_out).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted, "spans")
