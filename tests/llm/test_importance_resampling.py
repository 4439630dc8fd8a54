"""Importance resampling against a plain word-by-word version. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tabprep.llm import importance_resampling as resampling


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10000


def expected(docs, target, percent=25, seed=7):
    source, wanted = (Counter(bucket(f) for t in texts for f in features(t)) for texts in ([t for _, t in docs], target))
    all_source, all_wanted = sum(source.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (all_source + 10000) / ((source[b] + 1) * (all_wanted + 10000))))

    rows = []
    for doc_id, text in docs:
        found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = {id(r): k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((tuple([*r, drawn.get(id(r))]) for r in rows), key=str)


def made_up_docs():
    chance = random.Random(3)
    pool = ["ab", "Ab", "straße", "x1", "ÉTÉ", "q" * 45, "w" * 40, "the", "of", "漢字", "z" * 900]
    lines = [" ".join(chance.choice(pool) for _ in range(chance.randint(0, 30))) for _ in range(25)]
    docs = [(k, "\n".join(chance.choice(lines) for _ in range(chance.randint(1, 9)))) for k in range(80)]
    odd = [(90, None), (91, ""), (92, "\n\n .,\n"), (93, "one"), (94, "a\nb\n\n.\nc"), (None, lines[3] * 3), (5, docs[5][1]), (95, "y " * 40_000)]
    return docs + odd


def test_resampling_equals_plain_version(spark):
    docs = made_up_docs()
    target = ["the of ab", None, "straße the\nof the", ""]
    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in docs], "doc_id long, text string, line string, n int").repartition(5)
    found = resampling.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    got = sorted((tuple(r) for r in found.collect()), key=str)
    assert [r[:4] for r in got] == [r[:4] for r in expected(docs, target)]
    # the two rows with the same id and text may swap their ranks
    assert sorted(r[4] for r in got if r[4]) == sorted(r[4] for r in expected(docs, target) if r[4])
    assert {r for r in got if r[0] != 5} == {r for r in expected(docs, target) if r[0] != 5}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resampling.resample(one, none).first()["rank"] is None


def test_query_keeps_every_document(spark, root):
    found = resampling.resampled_documents_query(spark, root).toPandas()
    docs = spark.read.parquet(f"{root}/documents.parquet").toPandas()
    want = expected(list(zip(docs["doc_id"].tolist(), docs["text"])), spark.read.parquet(f"{root}/benchmark.parquet").toPandas()["text"])
    got = sorted((tuple(None if v != v else int(v) for v in r) for r in found.itertuples(index=False)), key=str)
    assert got == want
