"""Property tests: column functions agree with plain Python on generated text and numbers."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabprep.functions.numeric import round_half_even
from tabprep.functions.text import parse_decimal, strip_whitespace

PIECES = st.sampled_from(["1", "23", "-", "+", ".", "5", " ", "\t", " ", "　", "e", "x", "", "0", "\n"])
TEXTS = st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=1, max_size=60)
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def python_parse(t):
    if t is None:
        return None
    s = t.strip()
    return float(s) if NUMBER.fullmatch(s) else None


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_parse_decimal_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    assert got == [python_parse(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_strip_whitespace_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strip_whitespace(F.col("t"))).collect()]
    assert got == [t.strip() for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60))
def test_round_half_even_matches_numpy(spark, xs):
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [float(np.rint(x * 100.0) / 100.0) for x in xs]
