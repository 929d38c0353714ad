"""Token counts without tokens.

Counts the pieces that a SentencePiece model cuts a text into. One pass over
each word carries, for every position, the best way to reach it and how many
ids that takes; nothing is traced back and no ids are stored. Which piece wins
a position follows the tokenizer's own rules, ties included (see
`piece_model`), so a count equals the length of the encoded text.

A null text has a null count, an empty one zero. Texts are counted whole.
Repeated rows count alike, other columns are left alone.
"""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.piece_model import ending_pieces, remember, stay_apart, words


def count_word(word: str, model: SimpleNamespace) -> int:
    """Ids that the word's pieces take."""
    joins, unigram = model.joins, model.unigram
    # Per position: the last piece of the best way there, its score and its ids.
    last: list[int | None] = [None] * (len(word) + 1)
    best = [0.0] + [float("-inf")] * len(word)
    ids = [0] * (len(word) + 1)
    for at, (size, piece) in ending_pieces(word, model):
        end, start = at + 1, at + 1 - size
        left = last[start]
        if start and left is None:
            continue
        if unigram:
            score = best[start] + (model.unknown_score if piece < 0 else model.score_of[piece])
            if score <= best[end]:
                continue
            best[end] = score
        elif last[end] is not None:
            continue
        elif start:
            apart = joins.get((left << 32) + piece)
            if not (stay_apart(left, piece, model) if apart is None else apart):
                continue
        last[end] = piece
        if piece >= 0:
            ids[end] = ids[start] + 1
        elif model.bytes:
            ids[end] = ids[start] + len(chr(-1 - piece).encode())
        else:  # a run of unknown characters is one id
            ids[end] = ids[start] + (left is None or left >= 0)
    return ids[-1]


def piece_count(docs: DataFrame, model: SimpleNamespace, text: Column) -> DataFrame:
    """``docs`` with column n_pieces."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        counts = []
        for value in texts:
            found = None if value is None else words(value, shared.value)
            if found is not None:
                table = remember(found, shared.value, count_word)
                found = sum([table[word] for word in found])
            counts.append(found)
        return pd.Series(counts, dtype="Int64")

    return docs.withColumn("n_pieces", counted(text))
