"""SimHash near-duplicates by pivot distance tables.

A text is lower-cased (A-Z) and cut into shingles of ``shingle_words`` words,
repeats included; each shingle votes with its XXH64 on 64 fingerprint bits.
Texts are linked when their fingerprints differ in at most ``max_bits`` bits.

Equal fingerprints are one node, so copies cost nothing further. The 64 bits
are cut into ``max_bits + 2`` blocks: fingerprints that differ in at most
``max_bits`` bits agree in two whole blocks at least, and only those that share
two blocks are compared. There each fingerprint's Hamming distances to many
reference fingerprints stand in a table. Two fingerprints d bits apart differ
by at most d in every coordinate, so a pair with a larger coordinate
difference is discarded and only the rest are verified bit by bit.

Null and empty texts, and texts without words, have fingerprint zero and are
linked like any other. A text with fewer words than a shingle is one shingle.
An empty table gives an empty result; other columns are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm import bloom
from spokewise.llm.components import component_roots
from spokewise.session import checkpoint_root

HASH_SEED = 42
PIVOTS = 24
#: Fingerprints compared in one task; larger groups are split into tiles.
TILE_ROWS = 4096
VOTES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text."""
    # bytes.lower() and bytes.split() know ASCII letters and white space only.
    words = (text or b"").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, total, VOTES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                           for i in range(start, min(total, start + VOTES_AT_ONCE))], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, text_key, fp) per row: fp is the fingerprint as a signed long.

    text_key hashes the text itself, to tell apart rows that share an id.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else None, shingle_words)
                      for x in batch.column("text")]
            fp = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), fp],
                                             names=["doc_id", "text_key", "fp"])

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                       text.cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {id_type}, text_key long, fp long")


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of max_bits + 2 blocks that cover 64 bits."""
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int)
    return [(int(a), int(b - a)) for a, b in zip(cuts, cuts[1:], strict=False)]


def _keyed(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint under every pair of its blocks: (pair, shared, fp)."""
    keys = []
    for number, pair in enumerate(combinations(_blocks(max_bits), 2)):
        mask = sum(((1 << width) - 1) << first for first, width in pair)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("pair"),
                             F.col("fp").bitwiseAND(F.lit(signed)).alias("shared")))
    return nodes.select("fp", F.inline(F.array(*keys)))


def reference_fingerprints(count: int = PIVOTS) -> np.ndarray:
    """Fixed pseudo-random fingerprints to measure distances from."""
    return np.array([xxhash.xxh64_intdigest(str(i), HASH_SEED) for i in range(count)], np.uint64)


def links_within(fps: np.ndarray, max_bits: int, pivots: np.ndarray) -> list[tuple[int, int]]:
    """Links that join every two fingerprints reachable at ``max_bits`` or fewer.

    Takes distinct fingerprints. One row of pairs is looked at a time: the
    fingerprints after it in the order of the first coordinate, as far as that
    coordinate allows. Of linked fingerprints a spanning set is returned.
    """
    table = np.bitwise_count(fps[:, None] ^ pivots[None, :]).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    fps, table = fps[order], table[order]
    ends = np.searchsorted(table[:, 0], table[:, 0] + max_bits, side="right")
    parent = list(range(len(fps)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i in range(len(fps) - 1):
        others = np.arange(i + 1, ends[i])
        for group in (slice(1, 4), slice(4, None)):
            if len(others):
                others = others[(np.abs(table[others, group] - table[i, group]) <= max_bits).all(axis=1)]
        for j in others[np.bitwise_count(fps[others] ^ fps[i]) <= max_bits].tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[b] = a
                links.append((int(fps[i]), int(fps[j])))
    return links


def links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Edges (u, v) between distinct fingerprints of ``nodes`` (fp).

    They connect exactly the fingerprints that links of ``max_bits`` bits or
    fewer connect. A group larger than a tile is cut into tiles by hash, and
    every two tiles meet in a task of their own.
    """
    keyed = _keyed(nodes, max_bits)
    sizes = keyed.groupBy("pair", "shared").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    met = F.when(F.col("tiles") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: other != own),
        lambda other: F.least(other, own).cast("long") * F.col("tiles") + F.greatest(other, own)))
    grouped = (keyed.join(sizes, ["pair", "shared"]).withColumn("tiles", tiles)
               .select("pair", "shared", F.explode(met).alias("tile"), "fp")
               .repartition("pair", "shared", "tile")
               .sortWithinPartitions("pair", "shared", "tile"))
    pivots = reference_fingerprints()

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            keys = frame[["pair", "shared", "tile"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            yield linked(frame["fp"].to_numpy()[:last], cuts[:-1])
            held = frame.iloc[last:]
        if held is not None:
            yield linked(held["fp"].to_numpy(), np.array([], int))

    def linked(fps: np.ndarray, cuts: np.ndarray) -> pd.DataFrame:
        found = [link for group in np.split(fps.view(np.uint64), cuts) if len(group) > 1
                 for link in links_within(group, max_bits, pivots)]
        ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"u": ends[:, 0], "v": ends[:, 1]})

    return grouped.mapInPandas(compare, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, text_key, fp, component_id and kept.

    component_id is the smallest id that links reach, null only if every row
    of the component has a null id. One document of a component is kept, the
    one with that id; if several texts share it, the one with the smallest
    text_key. Texts are read once; what follows works on their fingerprints.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("first")
    nodes = rows.groupBy("fp").agg(first).checkpoint()
    roots = component_roots(links(nodes.select("fp"), max_bits))
    rooted = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")).checkpoint()
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first")).checkpoint()
    # From checkpoints, so that adaptive execution can split a hot component or fingerprint.
    named = rooted.drop("first").join(firsts, "root").select("fp", "first").checkpoint()
    return rows.join(named, "fp").select(
        "doc_id", "text_key", "fp", F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
         & F.col("text_key").eqNullSafe(F.col("first.text_key"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept.

    Rows that share both id and text are one document and stay or go together.
    Only rows that a bit filter of the dropped documents lets through are
    compared with them; the rest pass without a shuffle.
    """
    found = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    dropped = found.where("not kept").select("doc_id", "text_key").distinct().checkpoint()
    packed = bloom.build(dropped.select(F.xxhash64("doc_id", "text_key")), bloom.filter_bits(dropped.count()))
    text_key = F.xxhash64(F.col(text_col))
    suspect = bloom.membership(docs, packed)(F.xxhash64(F.col(id_col), text_key))
    gone = dropped.select(F.col("doc_id").alias("__gone_id"), F.col("text_key").alias("__gone_key"))
    left = docs.where(suspect).join(
        gone, F.col(id_col).eqNullSafe(F.col("__gone_id")) & (text_key == F.col("__gone_key")), "left_anti")
    return docs.where(~suspect).unionByName(left)
