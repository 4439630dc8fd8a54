"""Personal data in texts: fixed patterns, extended by a semi-Markov conditional random field.

The patterns find e-mail addresses, IPv4 addresses, payment card numbers and international phone
numbers in their usual forms. The field finds other forms of the same kinds, such as spelled-out
addresses or phone numbers without a country code. It scores whole candidate spans, so that a
feature can be a check sum or the grouping of all digits, and a dynamic program over spans of
bounded length chooses boundaries and kinds together. Pattern matches are fixed in that choice.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.samples import hashed_sample
from tabprep.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
#: Pieces (digit runs, letter runs, single characters) in the longest span the field proposes.
LONGEST = 28
#: Characters around a digit, at-sign or spelled-out separator that the field looks at.
AROUND = 40
#: Characters in the longest name before the at-sign of an address.
LONGEST_NAME = 64
#: Texts that the field is trained on, picked by a hash of the text.
TRAINING_DOCS = 1500
#: Passes over the training windows, step size, and pull of the weights towards 0.
STEPS, STEP_SIZE, DECAY = 25, 0.5, 0.01

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@](?:.{0,40}[0-9@])*")
_LOOKS = re.compile("[0-9@]")
_PIECE = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")
_AT = re.compile(r"@| at | ?[(\[] ?at ?[)\]] ?", re.IGNORECASE)
_DOT = re.compile(r"\.| dot | ?[(\[] ?dot ?[)\]] ?", re.IGNORECASE)
#: Separators of spelled-out addresses. A plain word before " at example.com" is no name: "look at example.com" is prose.
_SPELLED = re.compile(r"(?:[(\[] ?(?:at|dot) ?[)\]] ?| dot |[._][a-z]++ at (?=[a-z0-9-]++\.[a-z]))[a-z0-9.-]*+", re.IGNORECASE)
#: What tells a name from a plain word.
_NAMED = re.compile(r"[0-9]|[._][a-z]+$", re.IGNORECASE)
_NUMERIC = frozenset("0123456789 ().-+/")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of payment card numbers."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by kind and start; those of one kind never overlap."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    for run in _DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in four):
                found.append(("ip", start, end))
            start = end + 1
    for kind, pattern, least, most in (("card", _NUMBER, 16, 19), ("phone", _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((kind, m.start(), m.end()))
    return found


def _may_hold(text: str) -> bool:
    """Whether a text can hold personal data at all; most cannot."""
    return bool(_LOOKS.search(text) or _SPELLED.search(text))


def _windows(text: str) -> list[tuple[int, int]]:
    """Parts of the text around digits, at-signs and spelled-out addresses; apart from each other."""
    merged: list[tuple[int, int]] = []
    anchors = [m.span() for m in _ANCHOR.finditer(text)]
    anchors += [(m.start() - LONGEST_NAME, m.end()) for m in _SPELLED.finditer(text)]
    for start, end in sorted(anchors):
        start, end = max(0, start - AROUND), min(len(text), end + AROUND)
        if merged and start <= merged[-1][1]:
            first, last = merged.pop()
            start, end = first, max(last, end)
        merged.append((start, end))
    return merged


def _side(text: str, at: int) -> str:
    c = text[at] if 0 <= at < len(text) else " "
    return "9" if c in "0123456789" else "a" if c.isalpha() else "_" if c.isspace() else c


def candidates(text: str) -> list[tuple[Span, list[str]]]:
    """Spans of a window that may be personal data, each with the features of the whole span."""
    pieces = [m.span() for m in _PIECE.finditer(text)]
    out = []
    for i, (start, _) in enumerate(pieces):
        first = text[start]
        if not (first.isascii() and first.isalnum() or first in "+("):
            continue
        numeric = True
        for _, end in pieces[i : i + LONGEST]:
            last = text[end - 1]
            if last == "\n":
                break
            numeric = numeric and last in _NUMERIC
            if not (last.isascii() and last.isalnum()):
                continue
            span = text[start:end]
            edge = [f"left {_side(text, start - 1)}", f"right {_side(text, end)}"]
            if numeric:
                digits = re.sub("[^0-9]", "", span)
                if not 7 <= len(digits) <= 19:
                    continue
                groups = re.findall("[0-9]+", span)
                signs = re.sub("[0-9]+", "9", span)
                shape = [f"digits {len(digits)}", f"groups {' '.join(str(len(g)) for g in groups)}", f"signs {signs}"]
                if len(digits) >= 13:
                    shape.append(f"check {luhn(digits)} {digits[0] in '3456'}")
                if len(groups) == 4 and signs == "9.9.9.9":
                    shape.append(f"octets {max(map(int, groups)) <= 255}")
                # a card number needs its check digit; plain digits are no phone number, but may be any other
                kinds = ("ip", *(["card"] if len(digits) >= 13 and luhn(digits) else []), *(["phone"] if signs != "9" else []))
            elif (at := _AT.search(span)) and (dot := _DOT.search(span, at.end())):
                name, host = _DOT.sub(".", span[: at.start()]), _DOT.sub(".", span[at.end() :])
                if " " in name or not _DOMAIN.fullmatch(host):
                    continue
                if at[0].lower() == " at " and dot[0] == "." and not _NAMED.search(name):
                    continue
                shape = [f"at {at[0].lower().replace(' ', '')}", f"dot {dot[0].lower().replace(' ', '')}", f"name {bool(re.search('[0-9._]', name))}"]
                shape.append(f"end {len(host.rpartition('.')[2]) in (2, 3, 4)}")
                kinds = ("email",)
            else:
                continue
            out += [((kind, start, end), [f"{kind} {f}" for f in ["is", *shape, *edge]]) for kind in kinds]
    return out


def _log_add(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high)) if low - high > -40 else high


def _expected(size: int, spans: list[Span], scores: list[float]) -> list[float]:
    """Probability of every span over all ways to cut the window (forward-backward)."""
    by_end: dict[int, list[int]] = {}
    by_start: dict[int, list[int]] = {}
    for k, (_, start, end) in enumerate(spans):
        by_end.setdefault(end, []).append(k)
        by_start.setdefault(start, []).append(k)
    ahead, behind = [0.0] * (size + 1), [0.0] * (size + 1)
    for at in range(1, size + 1):
        ahead[at] = ahead[at - 1]
        for k in by_end.get(at, ()):
            ahead[at] = _log_add(ahead[at], ahead[spans[k][1]] + scores[k])
    for at in range(size - 1, -1, -1):
        behind[at] = behind[at + 1]
        for k in by_start.get(at, ()):
            behind[at] = _log_add(behind[at], behind[spans[k][2]] + scores[k])
    return [math.exp(ahead[s] + scores[k] + behind[e] - ahead[size]) for k, (_, s, e) in enumerate(spans)]


def _best(size: int, spans: list[tuple[Span, float]]) -> list[Span]:
    """The cut of highest score into spans that do not overlap and plain text."""
    by_end: dict[int, list[tuple[Span, float]]] = {}
    for span, score in spans:
        by_end.setdefault(span[2], []).append((span, score))
    best: list[tuple[float, Span | None]] = [(0.0, None)] * (size + 1)
    for at in range(1, size + 1):
        best[at] = (best[at - 1][0], None)
        for span, score in by_end.get(at, ()):
            if best[span[1]][0] + score > best[at][0]:
                best[at] = (best[span[1]][0] + score, span)
    chosen, at = [], size
    while at > 0:
        span = best[at][1]
        if span:
            chosen.append(span)
        at = span[1] if span else at - 1
    return chosen[::-1]


def _rewritten(kind: str, value: str, turn: int) -> tuple[str, bool]:
    """Another form of a pattern match, and whether it is still personal data."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        name, _, host = value.partition("@")
        forms = [f"{name} at {host.replace('.', ' dot ')}", f"{name}(at){host}", f"{name} [at] {host.replace('.', ' [dot] ')}", f"{name} (at) {host.replace('.', ' (dot) ')}"]
        return forms[turn % 4], True
    if kind == "phone":
        local = digits[-10:]
        forms = [f"({local[:3]}) {local[3:6]}-{local[6:]}", f"{local[:3]}-{local[3:6]}-{local[6:]}", f"{local[:3]}.{local[3:6]}.{local[6:]}"]
        wrong = [f"{local[:4]}-{local[4:6]}-{local[6:8]}", local[:8]]
        return (wrong[turn % 2], False) if turn % 5 == 4 or len(local) < 10 else (forms[turn % 3], True)
    if kind == "card":
        if turn % 2:
            return digits[:-1] + str((int(digits[-1]) + 1 + turn % 8) % 10), False
        return ".".join(digits[k : k + 4] for k in range(0, len(digits), 4)), True
    return ".".join(str(int(p) + 256) for p in value.split(".")), False


def fit_spans(texts: list[str]) -> dict[str, float]:
    """Feature weights, learned from the pattern matches in the texts and from rewritten ones.

    Without any match there are no weights, and the field proposes nothing.
    """
    windows: list[tuple[str, set[Span]]] = []
    for text in texts:
        for turn, (kind, start, end) in enumerate(pattern_spans(text)):
            before, after = text[max(0, start - 20) : start], text[end : end + 20]
            value, real = _rewritten(kind, text[start:end], len(windows) + turn)
            for middle, counts in ((text[start:end], True), (value, real)):
                gold = {(kind, len(before), len(before) + len(middle))} if counts else set()
                windows.append((before + middle + after, gold | {s for s in pattern_spans(before + middle + after) if counts}))
    prepared = []
    for text, gold in windows:
        spans = candidates(text)
        prepared.append((len(text), [s for s, _ in spans], [f for _, f in spans], gold))
    weights: dict[str, float] = {}
    squares: dict[str, float] = {}
    for _ in range(STEPS):
        slope: dict[str, float] = {}
        for size, spans, features, gold in prepared:
            scores = [sum(weights.get(f, 0.0) for f in fs) for fs in features]
            for span, fs, p in zip(spans, features, _expected(size, spans, scores)):
                gap = (span in gold) - p
                if abs(gap) > 1e-4:
                    for f in fs:
                        slope[f] = slope.get(f, 0.0) + gap
        for f, s in slope.items():
            s -= DECAY * weights.get(f, 0.0)
            squares[f] = squares.get(f, 1e-6) + s * s
            weights[f] = weights.get(f, 0.0) + STEP_SIZE * s / math.sqrt(squares[f])
    return weights


def find_spans(text: str, weights: dict[str, float]) -> list[tuple[str, int, int, bool]]:
    """Personal data of a text as (kind, start, end, by pattern), by kind and then start."""
    fixed = pattern_spans(text)
    found = [(*span, True) for span in fixed]
    if weights:
        fixed.sort(key=lambda span: span[1])
        for low, high in _windows(text):
            window = text[low:high]
            inside = [(k, s - low, e - low) for k, s, e in fixed if s < high and e > low]
            taken = bytearray(len(window))
            for _, start, end in inside:
                taken[max(0, start) : end] = b"\1" * (min(end, len(window)) - max(0, start))
            scored = [(span, sum(weights.get(f, -1.0) for f in features)) for span, features in candidates(window)]
            free = [(span, score) for span, score in scored if score > 0 and not any(taken[span[1] : span[2]])]
            found += [(kind, low + start, low + end, False) for kind, start, end in _best(len(window), free)]
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def fit_personal_data(docs: DataFrame, text_column: str = "text") -> dict[str, float]:
    """Train the field on at most ``TRAINING_DOCS`` texts with digits or at-signs, the same on every run."""
    texts = docs.select(F.col(text_column).cast("string").alias("text")).where(F.col("text").rlike("@|[0-9]{3}"))
    rows = hashed_sample(texts, "text", TRAINING_DOCS).toArrow()
    return fit_spans(rows["text"].to_pylist())


_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())]))


def _span_column(weights: dict[str, float], docs: DataFrame):
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, pattern: boolean>>")
    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = []
            for text in column:
                text = text.as_py() or ""
                rows = find_spans(text, shared.value) if _may_hold(text) else []
                found.append([dict(zip(("kind", "start", "end", "pattern"), row)) for row in rows])
            yield pa.array(found, _SPAN_TYPE)

    return spans


def find_personal_data(docs: DataFrame, weights: dict[str, float], text_column: str = "text", into: str = "personal_data") -> DataFrame:
    """Add the column ``into``: spans (kind, start, end, pattern) in code points, by kind and start.

    ``pattern`` tells pattern matches from what the field adds. NULL and empty texts have no spans;
    repeated rows get the same ones. Other columns stay as they are, but for one named ``into``.
    """
    return docs.withColumn(into, _span_column(weights, docs)(F.col(text_column).cast("string")))


def redact(docs: DataFrame, weights: dict[str, float], text_column: str = "text") -> DataFrame:
    """Replace all personal data in the text by its kind in angle brackets, such as ``<EMAIL>``.

    Overlapping spans become one mark, with the kind of the first. NULL texts stay NULL.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("string")
    def redacted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            out = []
            for text in column.to_pylist():
                if text and _may_hold(text):
                    parts, free = [], 0
                    for kind, start, end, _ in sorted(find_spans(text, shared.value), key=lambda s: (s[1], -s[2])):
                        if start >= free:
                            parts += [text[free:start], f"<{kind.upper()}>"]
                        free = max(free, end)
                    text = "".join([*parts, text[free:]])
                out.append(text)
            yield pa.array(out, pa.string())

    return docs.withColumn(text_column, redacted(F.col(text_column).cast("string")))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_query(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: pattern matches by kind, their digest, and all spans."""
    docs = load_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_personal_data(docs), into="found").select("doc_id", "found")
    fixed = F.filter("found", lambda s: s["pattern"])
    kinds = F.transform(fixed, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(fixed), 256).alias("base_sha256"), _written(F.col("found")).alias("spans"))
