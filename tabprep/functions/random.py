"""Portable, partition-independent randomness keyed by row content.

``keyed_uniform(seed, key)`` = (h + 0.5) / 2^32 where h is the first 8 hex digits of
md5(seed || ':' || key). It is a pure function of its inputs, so a lost executor
recomputes the same values, any partitioning gives the same sample, and the
same number can be reproduced in SQL engines that have md5.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def key_text(*cols: Column | str) -> Column:
    """Join key parts with ':' (NULL parts as empty text)."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(":", *parts)


def keyed_uniform(seed: int | str, *key: Column | str) -> Column:
    """Uniform value in (0, 1) determined by seed and key."""
    text = F.concat_ws(":", F.lit(str(seed)), key_text(*key))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_TWO_POW_32)


def keyed_normal(seed: int | str, *key: Column | str) -> Column:
    """Standard normal value from two keyed uniforms by the Box-Muller transform."""
    u1 = keyed_uniform(f"{seed}:a", *key)
    u2 = keyed_uniform(f"{seed}:b", *key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
