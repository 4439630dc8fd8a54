"""Context-tree scores against a plain recursive version. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabprep.llm import context_trees

DEPTH = 3


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def decisions(text):
    """(bytes before, bits before, bit) of every binary decision in a text."""
    data = b"\n" * DEPTH + " ".join(words(text)).encode() + b"\n"
    for place in range(DEPTH, len(data)):
        bits = f"{data[place]:08b}"
        for k in range(8):
            yield data[place - DEPTH : place], bits[:k], int(bits[k])


class PlainTree:
    def __init__(self, texts):
        self.counts, self.longer = {}, {}
        for text in texts:
            for before, bits, bit in decisions(text):
                for depth in range(DEPTH + 1):
                    node = (before[DEPTH - depth :], bits)
                    self.counts.setdefault(node, [0, 0])[bit] += 1
                    if depth:
                        self.longer.setdefault((node[0][1:], bits), set()).add(node)

    def own(self, node):
        a, b = self.counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weighted(self, node):
        if len(node[0]) == DEPTH:
            return self.own(node)
        return math.log(0.5 * math.exp(self.own(node)) + 0.5 * math.exp(sum(map(self.weighted, self.longer[node]))))

    def zero(self, before, bits, depth=0):
        node = (before[DEPTH - depth :], bits)
        a, b = self.counts[node]
        own = (a + 0.5) / (a + b + 1)
        if depth == DEPTH or (before[DEPTH - depth - 1 :], bits) not in self.counts:
            return own
        share = 0.5 * math.exp(self.own(node) - self.weighted(node))
        return share * own + (1 - share) * self.zero(before, bits, depth + 1)

    def score(self, text):
        total = 0.0
        for before, bits, bit in decisions(text):
            zero = self.zero(before, bits) if (b"", bits) in self.counts else 0.5
            total += math.log10(zero if bit == 0 else 1 - zero)
        return total


def made_up_docs():
    chance = random.Random(8)
    pool = ["ab", "Abc", "ba", "été", "c", "cab", "漢"]
    docs = [(k, k % 4 == 1, " \n".join(chance.choice(pool) for _ in range(chance.randint(0, 9)))) for k in range(24)]
    return docs + [(30, True, None), (31, False, ""), (32, True, "new £ zz"), (None, None, "ab  AB"), (3, False, docs[3][2]), (33, True, " \t")]


@pytest.mark.parametrize("frequent", [4, 1 << 20])
def test_scores_equal_plain_version(spark, monkeypatch, frequent):
    monkeypatch.setattr(context_trees, "FREQUENT", frequent)
    docs = made_up_docs()
    rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, out boolean, text string, key int").repartition(3)
    found = {(r["doc_id"], r["n_tokens"]): r for r in context_trees.score_documents(rows, F.col("out"), DEPTH).collect()}
    training = [t for _, out, t in docs if not out]
    tokens = Counter(w for t in training for w in [*words(t), None])
    total, distinct, tree = sum(tokens.values()), len(tokens), PlainTree(training)
    for doc_id, out, text in docs:
        own = [*words(text), None]
        row = found[doc_id, len(own)]
        assert row["held_out"] == bool(out) and row["train_tokens"] == total
        assert row["n_known"] == sum(w in tokens for w in own)
        assert row["base_score"] == pytest.approx(sum(math.log10((tokens[w] + 1) / (total + distinct + 1)) for w in own))
        assert row["score"] == pytest.approx(tree.score(text), rel=1e-7)


def test_probabilities_of_next_bytes_sum_to_one(spark):
    texts = ["abab ba", "aab b", "cab"]
    seen = Counter()
    for text in texts:
        data = b"\n" * DEPTH + text.encode() + b"\n"
        seen.update(int.from_bytes(data[k - DEPTH : k + 1], "big") for k in range(DEPTH, len(data)))
    before = int.from_bytes(b"bab", "big") << 8
    for byte in range(256):
        seen.setdefault(before | byte, 0)
    runs = spark.createDataFrame(list(seen.items()), "key long, n long")
    scores = context_trees.run_scores(runs, DEPTH).where(F.shiftright("key", 8) == before >> 8)
    assert scores.agg(F.sum(F.pow(F.lit(10.0), "value"))).first()[0] == pytest.approx(1)


def test_no_documents_and_no_training_documents(spark):
    schema = "doc_id long, text string"
    assert context_trees.score_documents(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    row = context_trees.score_documents(spark.createDataFrame([(1, "ab")], schema), F.lit(True)).first()
    assert (row["n_known"], row["base_score"], row["bits_per_byte"]) == (0, 0.0, pytest.approx(8))


def test_held_out_documents_take_few_bits(spark, root):
    scores = context_trees.document_scores_query(spark, root)
    assert scores.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    bits = {r["held_out"]: r["bits"] for r in scores.groupBy("held_out").agg(F.median("bits_per_byte").alias("bits")).collect()}
    assert bits[False] < bits[True] < 3.5
