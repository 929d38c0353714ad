"""Mixing sources to target weights, in words.

Every source has a weight; together the sources fill a mix as long as the
corpus. No source gives more than ``max_epochs`` times its own words: what it
cannot fill is shared among the others by weight. A source then gives whole
epochs and, for the rest, its documents in hash-random order up to the exact
budget. The order is cut into ranges of the hash; sums of the ranges give each
range its offset, so no task ever sorts or sums a whole source.

A null text has no words, a null source is a source of its own, and rows that
repeat count each time. Documents without words give nothing to a mix. An
empty table gives an empty result. Column functions only, no Python in tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.joins import bounded_broadcast
from spokewise.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 20_000


def cyclic_weight(position: Column) -> Column:
    """1, 2, 3, 1, ... for sources in order of their names."""
    return (position - 1) % 3 + 1


def source_targets(sizes: DataFrame, max_epochs: int = 3, weight=cyclic_weight) -> DataFrame:
    """(source, source_size, target) from (source, size); nulls sort last.

    Sources are taken in order of the words they can give per unit of weight.
    One is exhausted if that is less than what each unit still has to fill when
    its turn comes; the others share the remaining words by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These windows span the sources, one row each.
    named = totals.withColumn("weight", weight(F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))))
    most = F.lit(max_epochs) * F.col("source_size")
    by_reach = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source"))
    before = by_reach.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    unit = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0)))
            / F.sum("weight").over(by_reach.rowsBetween(0, Window.unboundedFollowing)))
    shared = named.withColumn("unit", unit).withColumn("exhausted", most < F.col("unit") * F.col("weight"))
    level = F.max(F.when(~F.col("exhausted"), F.col("unit"))).over(everything)
    return shared.select("source", "source_size", F.when(F.col("exhausted"), most.cast("double"))
                         .otherwise(F.least(most.cast("double"), level * F.col("weight"))).alias("target"))


def _order(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def mix_plan(docs: DataFrame, max_epochs: int = 3, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per row what the mix takes of it.

    Returns doc_id, source, size, source_size, target, taken (words, repeats
    counted), copies (whole documents) and place (the hash that orders a
    source). Texts are read once.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), _order(id_col, text_col).alias("place"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = bounded_broadcast(source_targets(rows, max_epochs).withColumnRenamed("source", "name").checkpoint())
    bits = max(0, math.ceil(math.log2(max(1, rows.count()) / RANGE_ROWS)))
    rows = rows.withColumn("range", F.shiftright("place", 64 - bits) if bits else F.lit(0).cast("long"))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(F.col("source").alias("of"), F.col("range").alias("at"),
                            F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
              .join(targets, F.col("source").eqNullSafe(F.col("name"))))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - F.col("epochs") * F.col("source_size") - F.col("offset") - F.col("ahead")
    return (placed.withColumn("epochs", epochs)
            .withColumn("taken", F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest)))
            .select("doc_id", "source", "size", "source_size", "target", "taken",
                    F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0)
                    .cast("int").alias("copies"), "epochs", "place"))


def mix(docs: DataFrame, max_epochs: int = 3, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: ``docs`` with each row as often as the mix takes it.

    Texts stay whole: a document that a budget cuts is in if at least half of
    it fits. The plan is reduced to one hash per source up to which documents
    are taken once more, so the texts themselves are not shuffled.
    """
    plan = mix_plan(docs, max_epochs, id_col, text_col, source_col)
    cuts = plan.groupBy(F.col("source").alias("__source")).agg(
        F.max("epochs").alias("__epochs"), F.max(F.when(F.col("copies") > F.col("epochs"), F.col("place"))).alias("__last"))
    more = F.coalesce(_order(id_col, text_col) <= F.col("__last"), F.lit(False)).cast("int")
    copies = F.when(F.regexp_count(F.col(text_col), F.lit(WORD)) > 0, F.col("__epochs") + more).otherwise(0)
    return (docs.join(bounded_broadcast(cuts.checkpoint()), F.col(source_col).eqNullSafe(F.col("__source")))
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .select(*[F.col(f"`{name}`") for name in docs.columns]))
