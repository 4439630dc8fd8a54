"""Main text of web pages: a linear-chain conditional random field over the leaf blocks.

A page is cut into blocks, the runs of text between block-level tags. Each block has features
from the tags, classes and ids above it and from its own text. The field labels the whole
sequence at once, so that a block is judged with its neighbours, and Viterbi's algorithm finds
the best labelling. Training pages are labelled by their own semantic elements. Each is also
trained on in disguise, with its elements renamed to the class names that pages use instead.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.samples import hashed_sample
from tabprep.llm.toxicity import messages
from tabprep.sources.tables import load_table

#: Largest number of pages that the field is trained on, picked by a hash of the page.
TRAINING_PAGES = 300
#: Disguises per training page, passes, step size and pull of the weights towards their start.
DISGUISES, STEPS, STEP_SIZE, DECAY = 3, 40, 0.3, 0.002

#: Names of elements, classes and ids that mostly hold the article, and of those that mostly do not.
MAIN_NAMES = ("article", "main", "content", "post", "entry", "story", "text", "body")
OTHER_NAMES = (
    "nav menu header footer sidebar aside ad ads advert advertisement promo sponsor sponsored banner cookie cookies consent "
    "notice alert popup modal subscribe newsletter signup form login search comment comments reply replies respond disqus share "
    "sharing social related recommended breadcrumb breadcrumbs pagination pager copyright widget toolbar skip tags dialog"
).split()

#: Names that say where a part stands or how it is built, and nothing of what it holds.
LAYOUT_NAMES = (
    "area bar block bottom box buttons card center column container first float footnote grid group icons inner item items last left links list "
    "outer page panel primary region right row secondary section site slot sticky top unit view wrap wrapper"
).split()
#: First words of class names that file a page under a subject.
_SUBJECTS = ("tag", "category", "topic", "subject")

#: Elements whose content is no markup, so that they end only at their own closing tag, and others without text of the page.
_RAW, _CLOSED = "script|style|textarea|iframe|title", "noscript|template|select|button|svg"
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
#: Comments, self-closed drawings and formulas, skipped elements (1 and 2), formulas (3), other tags (4 to 6).
#: A skipped element that is never closed loses only the text up to the next tag.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<(?:svg|math)\b{_ATTRIBUTES}(?<=/)>|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|$)"
    rf"|<({_CLOSED})\b{_ATTRIBUTES}>(?:(?:[^<]|<(?!/?\2\b))*+</\2\s*>|[^<]*)"
    rf"|<math\b{_ATTRIBUTES}>((?:[^<]|<(?!/?math\b))*+)</math\s*>|<(/?)([a-zA-Z][a-zA-Z0-9]*)({_ATTRIBUTES})>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_MARKUP = re.compile(rf"<!--.*?-->|</?[a-zA-Z]{_ATTRIBUTES}>", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math nobr object param embed q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_BLOCKS = _INLINE | {"p"}
_KNOWN = frozenset([*MAIN_NAMES, *OTHER_NAMES, *LAYOUT_NAMES])


@dataclass
class Block:
    """A run of text, the names above it, its nearest block tag and the characters in links."""

    text: str
    names: tuple[str, ...]
    tag: str
    linked: int


def telling_words(name: str) -> list[str]:
    """The words of a class name or id that tell what its element holds.

    In ``cookie-notice`` and ``sidebar-left`` every word is known and counts. Otherwise the last word is
    what the element is, and those before it only describe it: ``social-sciences`` are sciences.
    """
    words = [w.lower() for w in _WORD.findall(name) if len(w) > 1]
    if len(words) > 1 and words[0] in _SUBJECTS:
        return []
    return words if all(w in _KNOWN for w in words) else words[-1:]


def leaf_blocks(html: str) -> list[Block]:
    """The non-blank blocks of a page in order, with character references decoded."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = [("", ())]
    parts: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            tag = next((t for t, _ in reversed(stack) if t not in _INLINE), "")
            blocks.append(Block(text, stack[-1][1], tag, linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if any(tag == "a" for tag, _ in stack[-4:]):
                linked += len(text.strip())

    for token in _TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        add(_MARKUP.sub("", token[3] or ""))
        tag = (token[5] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in _INLINE:
            flush()
        if token[4]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in _EMPTY:
            continue
        if tag not in _INLINE:
            while stack[-1][0] in _CLOSED_BY_BLOCKS or tag == stack[-1][0] in ("li", "dt", "dd", "tr", "td", "th", "option"):
                stack.pop()
        names = stack[-1][1]
        if tag not in _INLINE and tag != "html":
            own = [tag] if tag in MAIN_NAMES or tag in OTHER_NAMES else []
            if token[6] and tag != "body":
                for m in _NAMES.finditer(token[6]):
                    own += [w for name in (m[1] or m[2] or m[3] or "").split() for w in telling_words(name)]
            if tag == "body":
                own = []
            names = tuple(dict.fromkeys((*names, *own)))
        stack.append((tag, names))
    add(html[at:])
    flush()
    return blocks


def block_features(block: Block) -> list[str]:
    """Features of a block: the names above it, its tag and the look of its text."""
    size = len(block.text)
    share = min(4, 4 * block.linked // size)
    length = "short" if size < 40 else "middle" if size < 200 else "long"
    ends = block.text[-1] in ".!?:;\"'”»…"
    names = [f"in {n}" for n in block.names]
    return ["is", f"tag {block.tag}", f"links {share}", f"length {length}", f"ends {ends}", "names" if names else "no names", *names]


@dataclass
class PageModel:
    """Weight of every feature for the main text, and the 2 x 2 scores of neighbouring labels."""

    weights: dict[str, float] = field(default_factory=dict)
    transitions: np.ndarray = field(default_factory=lambda: np.array([[0.5, -0.5], [-0.5, 0.5]]))

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The most likely labelling of a page's blocks (Viterbi)."""
        (oo, om), (mo, mm) = self.transitions.tolist()
        other = main = 0.0
        back = []
        for k, block in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in block_features(block))
            if k:
                steps = (main + mo > other + oo, main + mm > other + om)
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
                back.append(steps)
            main += score
        label, out = main > other, []
        for steps in [*reversed(back), None]:
            out.append(label)
            label = steps[label] if steps else label
        return out[::-1]


def start_weights() -> dict[str, float]:
    """Weights before training: what the names above a block usually mean."""
    return {"is": -0.5, "length long": 1.0, "links 4": -1.5} | {f"in {n}": 3.0 for n in MAIN_NAMES} | {f"in {n}": -6.0 for n in OTHER_NAMES}


def _disguised(blocks: list[Block], main: list[bool], chance: random.Random) -> tuple[list[Block], list[bool]]:
    """The page with renamed elements, and with side matter around and amid its paragraphs that reads like them."""
    body = tuple(chance.sample(MAIN_NAMES, chance.randint(1, 2)))
    out, labels = [], []
    for block, label in zip(blocks, main):
        names = body if label else (chance.choice(OTHER_NAMES),)
        out.append(Block(block.text, names, block.tag, block.linked))
        labels.append(label)
    paragraphs = [b for b, label in zip(blocks, main) if label]
    within = chance.choice([k for k, label in enumerate(main) if label])
    for place in (len(out), within, 0):
        aside = (*(body if place == within or chance.random() < 0.5 else ()), chance.choice(OTHER_NAMES))
        extra = [Block(b.text, aside, chance.choice(("p", "div", "li")), 0) for b in chance.sample(paragraphs, min(1 if place == within else 3, len(paragraphs)))]
        out[place:place] = extra
        labels[place:place] = [False] * len(extra)
    return out, labels


def neighbours(scores: np.ndarray, forward: np.ndarray, after: np.ndarray, transitions: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Expected number of each pair of labels over the blocks ``pairs`` and those that follow them."""
    ahead = np.exp(np.clip(scores[pairs + 1], -30, 30)) * after[pairs + 1]
    odds = np.stack([np.ones(len(pairs)), ahead, forward[pairs], forward[pairs] * ahead]) * np.exp(transitions).reshape(4, 1)
    return (odds / odds.sum(axis=0)).sum(axis=1).reshape(2, 2)


def fit_pages(pages: list[str]) -> PageModel:
    """Train on the pages that have an ``article`` or ``main`` element; without any, keep the start weights."""
    chance = random.Random(7)
    model = PageModel(start_weights())
    sequences = []
    for html in pages:
        blocks = leaf_blocks(html)
        main = [("article" in b.names or "main" in b.names) and not any(n in OTHER_NAMES for n in b.names) for b in blocks]
        if any(main):
            sequences += [(blocks, main)] + [_disguised(blocks, main, chance) for _ in range(DISGUISES)]
    if not sequences:
        return model
    rows = [block_features(b) for blocks, _ in sequences for b in blocks]
    target = np.array([label for _, labels in sequences for label in labels], dtype=float)
    first = np.cumsum([0] + [len(labels) for _, labels in sequences])
    index = {f: k for k, f in enumerate(dict.fromkeys(f for row in rows for f in row))}
    column = np.array([index[f] for row in rows for f in row])
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    start = np.array([model.weights.get(f, 0.0) for f in index])
    weights, squares = start.copy(), np.full(len(index), 1e-6)
    inside = np.ones(len(rows) - 1, dtype=bool)
    inside[first[1:-1] - 1] = False
    pairs, pair_squares = np.flatnonzero(inside), np.full((2, 2), 1e-6)
    seen = np.zeros((2, 2))
    np.add.at(seen, (target[pairs].astype(int), target[pairs + 1].astype(int)), 1)
    for _ in range(STEPS):
        scores = np.bincount(row, weights=weights[column], minlength=len(rows))
        forward, after = messages(scores, first, model.transitions)
        likely = forward * after / (1 + forward * after)
        slope = seen - neighbours(scores, forward, after, model.transitions, pairs)
        pair_squares += slope**2
        steps = STEP_SIZE * slope / np.sqrt(pair_squares)
        slope = np.bincount(column, weights=(target - likely)[row], minlength=len(index)) - DECAY * len(rows) * (weights - start) / 10
        squares += slope**2
        weights += STEP_SIZE * slope / np.sqrt(squares)
        model.transitions = model.transitions + steps
    model.weights |= dict(zip(index, weights.tolist()))
    return model


def fit_main_text(pages: DataFrame, html_column: str = "html") -> PageModel:
    """Train on at most ``TRAINING_PAGES`` pages, the same ones on every run."""
    html = pages.select(F.col(html_column).cast("string").alias("html")).where(F.length("html") > 0)
    rows = hashed_sample(html, "html", TRAINING_PAGES).toArrow()
    return fit_pages(rows["html"].to_pylist())


def extract_main_text(pages: DataFrame, model: PageModel, html_column: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every page as the column ``into``.

    White space inside a block becomes one space, and blocks are joined by an empty line. NULL and
    empty pages, and pages without main text, give an empty text. Repeated rows give the same
    text. Other columns stay as they are, but for one named ``into``.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def text(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in column:
            out = []
            for html in pages:
                blocks = leaf_blocks(html.as_py() or "")
                out.append("\n\n".join(b.text for b, main in zip(blocks, shared.value.labels(blocks)) if main))
            yield pa.array(out, pa.string())

    return pages.withColumn(into, text(F.col(html_column).cast("string")))


def main_text_query(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, with its length in code points."""
    pages = load_table(spark, root, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, fit_main_text(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
