"""Bit filters over 64-bit keys, filled by Spark tasks and merged by segment."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT_BITS = 1 << 18
KEY_BITS = 8
#: 32 MB. A larger set would fill the filter more densely: more keys would pass it
#: without being in the set, though none of the set would be missed.
MAX_BITS = 1 << 28
FLUSH_KEYS = 250_000


def filter_bits(keys: int) -> int:
    """KEY_BITS a key, in whole segments, at most MAX_BITS."""
    return min(MAX_BITS, max(1, -(-KEY_BITS * keys // SEGMENT_BITS)) * SEGMENT_BITS)


def _spots(keys: np.ndarray, bits: int) -> np.ndarray:
    """The two bits of each key."""
    keys = keys.astype(np.int64).view(np.uint64)
    mixed = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return np.stack([keys % np.uint64(bits), (mixed >> np.uint64(7)) % np.uint64(bits)]).astype(np.int64)


def build(keys: DataFrame, bits: int, times: int = 1) -> np.ndarray:
    """Packed bits that at least ``times`` (1 or 2) insertions of keys hit.

    ``keys`` has one column of non-null 64-bit hashes. With ``times=2`` every
    key that occurs twice has both its bits set. A task sends each bit at most
    twice, however often a key repeats in it.
    """
    def spots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        for frame in frames:
            held.append(frame.iloc[:, 0].to_numpy())
            if sum(map(len, held)) >= FLUSH_KEYS:
                yield by_segment(held)
                held = []
        if held:
            yield by_segment(held)

    def by_segment(held: list[np.ndarray]) -> pd.DataFrame:
        spot, hits = np.unique(_spots(np.concatenate(held), bits), return_counts=True)
        cuts = np.flatnonzero(np.diff(spot // SEGMENT_BITS)) + 1
        rows = []
        for part, n in zip(np.split(spot, cuts), np.split(hits, cuts), strict=True):
            if len(part):
                offset = (part % SEGMENT_BITS).astype("<u4")
                rows.append((int(part[0] // SEGMENT_BITS), offset.tobytes(), offset[n > 1].tobytes()))
        return pd.DataFrame(rows, columns=["segment", "once", "again"])

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits: dict[int, np.ndarray] = {}
        for frame in frames:
            for segment, once, again in frame.itertuples(index=False):
                count = hits.setdefault(segment, np.zeros(SEGMENT_BITS, np.uint8))
                offset = np.frombuffer(once, "<u4")
                count[offset] = np.minimum(count[offset] + 1, 2)
                count[np.frombuffer(again, "<u4")] = 2
        for segment, count in hits.items():
            yield pd.DataFrame({"segment": [segment], "bits": [np.packbits(count >= times).tobytes()]})

    sent = keys.mapInPandas(spots, "segment int, once binary, again binary")
    merged = sent.repartition("segment").mapInPandas(merge, "segment int, bits binary")
    packed = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        packed[row.segment * SEGMENT_BITS // 8:][:SEGMENT_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return packed


def membership(table: DataFrame, packed: np.ndarray) -> Callable[[Column], Column]:
    """A column function: whether a key may be in the filter (never false for a member)."""
    shared = table.sparkSession.sparkContext.broadcast(packed)
    bits = len(packed) * 8

    @F.pandas_udf("boolean")
    def may_contain(key: pd.Series) -> pd.Series:
        spots = _spots(key.to_numpy(), bits)
        held = (shared.value[spots >> 3] >> (7 - (spots & 7)).astype(np.uint8)) & 1
        return pd.Series(held.all(axis=0))

    return may_contain
