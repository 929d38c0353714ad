"""Exact-size sampling without replacement.

``DataFrame.sample`` draws a fraction, not a count. Here every row gets a
uniform key from a seeded hash of its values, so the draw is repeatable and a
recomputed partition (say after a lost executor) draws the same rows. A first
pass keeps the rows whose key falls under a threshold chosen to leave a few
more than ``n`` candidates; only those candidates are ordered and cut to
exactly ``n``. Equal rows share a key and are drawn or passed over together,
except at the cut.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MASK = (1 << 63) - 1


def sample_exact(df: DataFrame, n: int = 40_000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows of ``df`` (all rows if it has fewer)."""
    if n < 0:
        raise ValueError("n must not be negative")
    total = df.count()
    if total <= n:
        return df
    cols = df.columns
    key = (F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit(_MASK))
           / F.lit(float(1 << 63)))
    keyed = df.withColumn("_draw", key)
    fraction = min(1.0, (n + 6 * math.sqrt(n) + 64) / total)
    while True:
        candidates = keyed.where(F.col("_draw") < fraction)
        if fraction >= 1.0 or candidates.count() >= n:
            break
        fraction = min(1.0, fraction * 1.5)
    return candidates.orderBy("_draw").limit(n).drop("_draw")
