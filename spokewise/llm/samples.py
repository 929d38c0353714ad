"""Samples of a bounded size for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.joins import bounded_broadcast


def hash_sample(rows: DataFrame, id_col: str, group_col: str, most: int) -> DataFrame:
    """Distinct (id, group) pairs, ``most`` of each group at most: those with the smallest hashes.

    Pairs whose hash is far above what ``most`` of a group's ids reach are
    left out before anything is shuffled, so a task never gets more than about
    twice ``most`` ids of a group. Null ids and null groups are passed over.
    """
    known = rows.select(id_col, group_col).where(F.col(id_col).isNotNull() & F.col(group_col).isNotNull())
    place = F.shiftrightunsigned(F.xxhash64(id_col, group_col), 11) / F.lit(2.0 ** 53)
    sizes = known.groupBy(group_col).agg(F.approx_count_distinct(id_col).alias("size"))
    near = known.join(bounded_broadcast(sizes), group_col).where(place * F.col("size") <= 2 * most + 100)
    first = Window.partitionBy(group_col).orderBy("place", id_col)
    return near.select(id_col, group_col).distinct().withColumn("place", place).withColumn(
        "n", F.row_number().over(first)).where(F.col("n") <= most).select(id_col, group_col)
