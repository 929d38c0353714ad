"""Exact deduplication with a two-pass Bloom filter.

The first pass hashes every text into a filter that keeps only the bits hit
twice. The second pass probes it: a text whose bits are not all set occurs
once and passes straight through; only the others are shuffled and compared
by SHA-256. A filter has a largest size. A table with more texts than it can tell
apart is first written by range of their hashes, and each range has its own filter.

Nulls and empty texts count as equal. Of equal texts the row with the largest
id stays; a null id is smaller than any other. Rows that share both id and
text are one document: `duplicate_groups` gives them the same answer and
`drop_duplicates` keeps one of them. An empty table gives an empty result, and
other columns, whatever their names, are carried along or left out whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm import bloom
from spokewise.session import checkpoint_root, run_folder


def _ranges(rows: DataFrame, key: Column) -> list[tuple[DataFrame, Column]]:
    """Rows by range of a 64-bit hash, each with a column that is false only where the hash occurs once.

    Ranges are written where their rows lie, without a shuffle.
    """
    count = rows.count()
    ranges = max(1, -(-count * bloom.KEY_BITS // bloom.MAX_BITS))
    parts = [rows]
    if ranges > 1:
        path = f"{run_folder(rows.sparkSession, 'hash-ranges')}/rows"
        # Bits that the filter's own spots hardly depend on.
        number = F.pmod(F.xxhash64(key), F.lit(ranges)).cast("int")
        rows.select(F.struct("*").alias("row"), number.alias("range")).write.partitionBy("range").parquet(path)
        stored = rows.sparkSession.read.parquet(path)
        parts = [stored.where(F.col("range") == number).select("row.*") for number in range(ranges)]
    found = []
    for part in parts:
        packed = bloom.build(part.select(key), bloom.filter_bits(-(-count // ranges)), times=2)
        found.append((part, bloom.membership(part, packed)(key)))
    return found


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the row that stands for its text.

    Returns doc_id, keep_id, group_size (rows with this text), kept and
    text_sha256. The texts are read once; hashes and ids go on from a
    checkpoint.
    """
    checkpoint_root(docs.sparkSession)
    hashed = docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"),
    ).checkpoint()
    found = reduce(DataFrame.unionByName, [_groups(*part) for part in _ranges(hashed, F.xxhash64("digest"))])
    return found.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _groups(hashed: DataFrame, may_repeat: Column) -> DataFrame:
    """``doc_id, digest, keep_id, group_size`` of each row."""
    probed = hashed.withColumn("suspect", may_repeat)
    suspects = probed.where("suspect").drop("suspect")
    # From a checkpoint, so that both sides of the join are dealt out anew and
    # adaptive execution can split the rows of a text with very many copies.
    groups = suspects.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).checkpoint()
    once = probed.where("not suspect").select(
        "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return suspects.join(groups, "digest").select(*once.columns).unionByName(once)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept.

    Rows with a text that occurs once are not shuffled. Of the others each
    task sends on at most one row per text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashable = [F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind]
    # The hash of the whole row settles ties between rows of one id.
    rank = F.struct(F.col(id_col), F.xxhash64(*hashable))
    found = []
    for part, may_repeat in _ranges(docs, F.xxhash64(text)):
        kept = part.where(may_repeat).groupBy(F.sha2(text, 256).alias("digest")).agg(
            F.max_by(F.struct("*"), rank).alias("row"))
        found += [part.where(~may_repeat), kept.select("row.*")]
    return reduce(DataFrame.unionByName, found)
