"""Packing: every piece has a place of its own, and few sequences are used."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokewise.llm import packing

TEXTS = [None, "", "one", "same", "same", "naïve 東京 🎉", " ", "many words " * 3_000, "x" * 700]


def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def fewest(lengths, capacity):
    """The least number of sequences, by trying every place for each piece."""
    best = len(lengths)

    def put(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j in {room: j for j, room in enumerate(rooms) if room >= lengths[i]}.values():
            put(i + 1, [*rooms[:j], rooms[j] - lengths[i], *rooms[j + 1:]])
        put(i + 1, [*rooms, capacity - lengths[i]])

    put(0, [])
    return best


@settings(max_examples=150, deadline=None)
@given(lengths=st.lists(st.integers(1, 20), max_size=9))
def test_few_pieces_are_packed_almost_best(lengths):
    lengths = sorted(lengths, reverse=True)
    counts = np.bincount(lengths, minlength=21)
    fillings = packing.plan(counts)
    held = np.zeros(21, int)
    for pieces, times in fillings:
        assert packing.filled(pieces) <= 20
        for length, each in pieces:
            held[length] += each * times
    assert (held == counts).all()
    assert sum(times for _, times in fillings) <= fewest(lengths, 20) + 1


def test_the_program_beats_putting_pieces_where_they_fit_best():
    lengths = np.random.default_rng(7).integers(500, 800, 20_000)
    counts = np.bincount(lengths, minlength=2049)
    sequences = sum(times for _, times in packing.plan(counts))
    best_fit = sum(times for _, times in packing.fill_up(packing.Counter(), counts.copy(), 2048))
    assert -(-lengths.sum() // 2048) <= sequences < 0.98 * best_fit


def test_documents_are_cut_and_placed_without_gaps(spark):
    rows = [(i, text, "old") for i, text in enumerate(TEXTS)] + [(None, "no id", "old"), (3, "same", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    found = packing.pack_documents(docs, tokenizer_json(), 64).collect()
    library, sequences, by_id = Tokenizer.from_str(tokenizer_json()), defaultdict(list), defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
        by_id[row.doc_id].append(row)
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1].tolist()]
        assert sum(n for _, n in places) <= 64
    for doc_id, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in by_id[doc_id]})
        first = (len(ids) - 1) % 64 + 1
        cuts = [0, *range(first, len(ids) + 1, 64)]
        assert pieces == [(i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert len(by_id[3]) == 2  # a repeated row is packed too
    assert len(sequences) == -(-sum(r.length for r in found) // 64)


def test_nothing_to_pack(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, tokenizer_json(), 64).collect() == []
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack(spark.createDataFrame([(9,)], "length long"), 8)
