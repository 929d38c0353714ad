"""Global row positions without a single-partition window.

``row_number()`` over a window with no partition moves every row into one
task. Here the rows are range-sorted across partitions, each row gets its
partition and offset from ``monotonically_increasing_id`` (partition index in
the upper bits, row index within the partition in the lower 33), and the
start of each partition comes from per-partition counts: one small row per
partition. The sorted rows are checkpointed first so that both passes see
the same partitions.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.session import checkpoint_root

_LOW_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order``."""
    checkpoint_root(df.sparkSession)
    ids = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    ids = ids.checkpoint(eager=True)
    part = F.shiftright("_row_id", _LOW_BITS)
    counts = sorted((r[0], r[1]) for r in ids.groupBy(part.alias("p")).count().collect())
    starts = [0] + list(accumulate(n for _, n in counts))[:-1]
    offsets = df.sparkSession.createDataFrame(
        [(p, s) for (p, _), s in zip(counts, starts)], "_part long, _start long")
    within = F.col("_row_id").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    out = ids.join(F.broadcast(offsets), part == offsets["_part"], "inner")
    # Rows stay in their range-sorted partitions; the position column carries
    # the order, so no second sort is needed.
    return out.withColumn(name, F.col("_start") + within + 1).drop("_row_id", "_part", "_start")
