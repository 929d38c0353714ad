"""SentencePiece encoding and decoding.

A word is encoded in one pass over the pieces that an Aho-Corasick automaton
finds in it (see `piece_model`); each position keeps the piece that best ends
there, and following them back from the end gives the word's ids. Ids equal
those of the SentencePiece library for the same model file.

A null text has null ids; an empty one has none. Characters without a piece
become bytes if the model has byte pieces, else one unknown id for each run of
them. Texts are encoded whole, whatever their length. Other columns and
repeated rows are left as they are; an empty table stays empty.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from spokewise.llm.piece_model import SPACE, ending_pieces, remember, stay_apart, words

#: Rows encoded before they are handed on.
ROWS_AT_ONCE = 64


def segment(word: str, model: SimpleNamespace) -> list[int]:
    """The pieces of a word; a character without one as -1 - its code point."""
    last: list[int | None] = [None] * (len(word) + 1)
    came_from = [0] * (len(word) + 1)
    if model.unigram:
        best = [0.0] + [float("-inf")] * len(word)
        for at, (size, piece) in ending_pieces(word, model):
            start = at + 1 - size
            score = best[start] + (model.unknown_score if piece < 0 else model.score_of[piece])
            if score > best[at + 1]:
                best[at + 1], last[at + 1], came_from[at + 1] = score, piece, start
    else:
        joins = model.joins
        for at, (size, piece) in ending_pieces(word, model):
            if last[at + 1] is None:
                start = at + 1 - size
                if start:
                    left = last[start]
                    if left is None:
                        continue
                    apart = joins.get((left << 32) + piece)
                    if not (stay_apart(left, piece, model) if apart is None else apart):
                        continue
                last[at + 1], came_from[at + 1] = piece, start
    pieces, end = [], len(word)
    while end:
        pieces.append(last[end])
        end = came_from[end]
    return pieces[::-1]


def word_ids(word: str, model: SimpleNamespace) -> bytes:
    """The ids of a word as 32-bit integers."""
    pieces = segment(word, model)
    if min(pieces) >= 0:
        return array("i", pieces).tobytes()
    ids: list[int] = []
    for piece in pieces:
        if piece >= 0:
            ids.append(piece)
        elif model.bytes:
            ids += [model.bytes[byte] for byte in chr(-1 - piece).encode()]
        elif ids[-1:] != [model.unknown]:
            ids.append(model.unknown)
    return array("i", ids).tobytes()


def encode_bytes(text: str, model: SimpleNamespace) -> bytes:
    """The ids of a text as 32-bit integers."""
    found = words(text, model)
    table = remember(found, model, word_ids)
    return b"".join([table[word] for word in found])


def encode(text: str, model: SimpleNamespace) -> np.ndarray:
    """The ids of a text."""
    return np.frombuffer(encode_bytes(text, model), np.int32)


def lossless(text: str, ids: np.ndarray, model: SimpleNamespace) -> bool:
    """Whether the ids of a text decode to it again."""
    return decode(ids, model) == text


def decode(ids: np.ndarray, model: SimpleNamespace) -> str:
    """The text of some ids; bytes that are no UTF-8 become U+FFFD."""
    if not hasattr(model, "spelled"):
        model.spelled = [piece.replace(SPACE, " ").encode() for piece in model.pieces]
        model.spelled[model.unknown] = " ⁇ ".encode()
        for byte, number in model.bytes.items():
            model.spelled[number] = bytes([byte])
    text = b"".join(map(model.spelled.__getitem__, ids.tolist())).decode(errors="replace")
    return text[1:] if model.prefix and text[:1] == " " else text


def with_ids(docs: DataFrame, model: SimpleNamespace, text_col: str = "text") -> DataFrame:
    """``docs`` with columns piece_ids and lossless (decoding gives the text back).

    Columns that already have these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("piece_ids", "lossless")
    place = docs.columns.index(text_col)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = part.column(place).to_pylist()
                coded = [b"" if text is None else encode_bytes(text, shared.value) for text in texts]
                ends = np.cumsum([0, *(len(data) // 4 for data in coded)]).tolist()
                values = np.frombuffer(b"".join(coded), np.int32)
                # A null start makes a null list.
                ids = pa.ListArray.from_arrays(
                    pa.array([None if text is None else a for text, a in zip(texts, ends)] + ends[-1:], pa.int32()),
                    pa.array(values))
                back = [None if text is None else lossless(text, values[a:b], shared.value)
                        for text, (a, b) in zip(texts, pairwise(ends), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, ids, pa.array(back, pa.bool_())],
                    names=[*part.schema.names, "piece_ids", "lossless"])

    return docs.mapInArrow(encoded, StructType([
        *docs.schema.fields, StructField("piece_ids", ArrayType(IntegerType())), StructField("lossless", BooleanType())]))


def to_text(docs: DataFrame, model: SimpleNamespace, ids: Column) -> DataFrame:
    """``docs`` with column decoded, the text of an array of ids; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decoded(arrays: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else decode(np.asarray(x, int), shared.value) for x in arrays], dtype=object)

    return docs.withColumn("decoded", decoded(ids))
