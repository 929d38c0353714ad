"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. Three letters in a
row are bound into one vector: each letter's vector is permuted by its place
and the three are multiplied. The vectors of a text's trigrams are added up
(bundled) into its profile, and the profiles of known texts into a prototype
per language. A text gets the language whose prototype has the largest cosine
with its profile.

Case does not count, and runs of other characters count as one space. Texts
that are null or hold no letter are `und` with score 0. Whole texts are read,
long ones in slices. Repeated rows get equal answers, other columns are left
alone, and an empty table gives an empty result. If there was nothing to learn
from, every text is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.samples import hash_sample
from spokewise.operators.joins import bounded_broadcast

DIMENSIONS = 1024
#: Texts a language's prototype is learned from at most, chosen by hash.
SAMPLE_PER_LANGUAGE = 2_000
UNDETERMINED = "und"
SLICE_CHARS = 200_000
TEXTS_AT_ONCE = 64
SPACE = ord(" ")


def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, other characters as single spaces."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    kinds = np.flatnonzero(np.bincount(codes))
    table = np.zeros(int(kinds.max(initial=0)) + 1, bool)
    table[kinds] = [chr(code).isalpha() for code in kinds]
    known = table[codes]
    codes = np.where(known, codes, SPACE)
    return codes[known | np.r_[True, known[:-1]]] if known.any() else codes[:0]


def profiles(texts: list[str | None]) -> np.ndarray:
    """One profile per text, zero for texts without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    owners, runs = [], []
    for i, text in enumerate(texts):
        for start in range(0, len(text or ""), SLICE_CHARS):
            run = _letters(text[start:start + SLICE_CHARS])
            if len(run):
                owners.append(i)
                runs.append(np.r_[SPACE, run, SPACE])
            if sum(map(len, runs)) >= SLICE_CHARS:
                _bundle(out, owners, runs)
                owners, runs = [], []
    _bundle(out, owners, runs)
    return out


def _bundle(out: np.ndarray, owners: list[int], runs: list[np.ndarray]) -> None:
    """Add the trigram vectors of each run to its owner's profile."""
    if not runs:
        return
    codes = np.concatenate(runs)
    alphabet = np.flatnonzero(np.bincount(codes))
    letter = np.zeros(int(alphabet[-1]) + 1, np.int64)
    letter[alphabet] = np.arange(len(alphabet))
    codes = letter[codes]
    run_of = np.repeat(np.arange(len(runs)), [len(run) for run in runs])
    whole = run_of[2:] == run_of[:-2]
    size = len(alphabet)
    grams = (codes[:-2] * size + codes[1:-1]) * size + codes[2:]
    grams, column = np.unique(grams[whole], return_inverse=True)
    counts = np.bincount(run_of[2:][whole] * len(grams) + column, minlength=len(runs) * len(grams))
    vectors = np.array([letter_vector(int(code)) for code in alphabet])
    bound = (np.roll(vectors, 2, axis=1)[grams // size ** 2] * np.roll(vectors, 1, axis=1)[grams // size % size]
             * vectors[grams % size])
    np.add.at(out, owners, counts.reshape(len(runs), -1).astype(np.float32) @ bound.astype(np.float32))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample_per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A prototype for each language of ``docs``; rows without a language are passed over."""
    known = docs.select(F.col(id_col).alias("chosen"), F.col(lang_col).alias("spoken"))
    sample = bounded_broadcast(hash_sample(known, "chosen", "spoken", sample_per_language))

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for start in range(0, len(frame), TEXTS_AT_ONCE):
                part = frame.iloc[start:start + TEXTS_AT_ONCE]
                for lang, profile in zip(part.lang, _unit(profiles(part.text.tolist())), strict=True):
                    sums[lang] = sums.get(lang, 0) + profile
        if sums:
            yield pd.DataFrame({"lang": list(sums), "profile": [x.astype(float) for x in sums.values()]})

    texts = docs.select(F.col(id_col).alias("chosen"), F.col(lang_col).alias("spoken"), F.col(text_col).alias("text")).join(
        sample, ["chosen", "spoken"]).select(F.col("spoken").alias("lang"), "text")
    prototypes: dict[str, np.ndarray] = {}
    for row in texts.mapInPandas(add_up, "lang string, profile array<double>").toLocalIterator():
        prototypes[row.lang] = prototypes.get(row.lang, 0) + np.array(row.profile)
    return {lang: profile for lang, profile in sorted(prototypes.items()) if np.any(profile)}


def identify(prototypes: dict[str, np.ndarray], text: Column) -> Column:
    """A struct of lang_pred and score (the cosine, at least 0) for a text column."""
    prototypes = prototypes or {UNDETERMINED: np.zeros(DIMENSIONS)}
    names = np.array([*prototypes, UNDETERMINED], dtype=object)
    known = _unit(np.array(list(prototypes.values()))).astype(np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def compared(texts: pd.Series) -> pd.DataFrame:
        best, scores = [], []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            found = profiles(texts.iloc[start:start + TEXTS_AT_ONCE].tolist())
            cosines = _unit(found) @ known.T
            best.append(np.where(found.any(axis=1), cosines.argmax(axis=1), len(known)))
            scores.append(np.clip(cosines.max(axis=1), 0, 1))
        return pd.DataFrame({"lang_pred": names[np.concatenate(best)], "score": np.concatenate(scores).astype(float)})

    return compared(text)
