"""A text quality classifier learned from trusted positives and unlabelled text.

Positive-unlabelled learning: some documents are known to be good, the rest of
the corpus is good or bad in an unknown share. The share (class prior) is
estimated first, then a logistic model minimises the non-negative unbiased
risk: the loss on unlabelled text as negatives, less what its good part must
have added to it, never below zero.

The model sees the text only: shares of kinds of characters, repeated words
and lengths, taken from the whole text. A null text is an empty one; both get
a score. Rows that repeat get equal scores, other columns are left alone and
an empty table gives an empty result. Without a trusted positive or without
unlabelled text there is nothing to learn, and every score is 0.5.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.samples import hash_sample

#: Rows of each kind that a model is fitted on at most, chosen by hash.
SAMPLE_ROWS = 20_000
CHARACTER_KINDS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,", b"!?",
    b"|<>{}[]()=+/\\_~^`\"':;-@", bytes(range(128, 256)),
]


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, len(CHARACTER_KINDS), np.uint8)
    for number, members in enumerate(CHARACTER_KINDS):
        kinds[list(members)] = number
    return kinds


def features(texts: pd.Series) -> np.ndarray:
    """One row of numbers per text."""
    kinds, rows = _kind_of_byte(), []
    for text in texts:
        data = (text or "").encode()
        words = data.lower().split()
        shares = np.bincount(kinds[np.frombuffer(data, np.uint8)], minlength=len(CHARACTER_KINDS) + 1) / max(1, len(data))
        count = max(1, len(words))
        rows.append([*np.sqrt(shares), sum(a == b for a, b in pairwise(words)) / count,
                     len(set(words)) / count, np.log1p(len(words)) / 10, min(len(data) / count, 40) / 10])
    return np.array(rows, float).reshape(-1, len(CHARACTER_KINDS) + 5)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.c_[x, np.ones(len(x))]


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, steps: int = 500) -> float:
    """The share of good rows among the unlabelled ones.

    A model that tells good from unlabelled rows orders both. Above any score
    lie a part of the good rows and at least that part of the unlabelled good
    ones, so the ratio of the two parts bounds the share; the tightest bound,
    with room for chance, is taken on rows that the model has not seen.
    """
    both = np.r_[good[::2], unlabelled[::2]]
    labels = np.r_[np.ones(len(good[::2])), np.zeros(len(unlabelled[::2]))]
    weights = np.zeros(both.shape[1])
    for _ in range(steps):
        weights -= 0.5 * both.T @ (_probability(both, weights) - labels) / len(both)
    seen = [np.sort(_probability(x[1::2] if len(x) > 1 else x, weights)) for x in (good, unlabelled)]
    above = [1 - np.searchsorted(x, seen[0], side="left") / len(x) for x in seen]
    chance = sum(np.sqrt(np.log(40) / (2 * len(x))) for x in seen)
    best = np.argmin((above[1] + chance) / np.maximum(above[0], 1e-9))
    return float(np.clip(above[1][best] / above[0][best], 0.01, 0.99))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, steps: int = 3000,
        rate: float = 0.5) -> Model:
    """Minimise the non-negative unbiased risk by gradient steps on all rows."""
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
    good, unlabelled = (_with_one((x - mean) / scale) for x in (good, unlabelled))
    prior = estimate_prior(good, unlabelled) if prior is None else prior
    weights = np.zeros(good.shape[1])
    for _ in range(steps):
        p_good, p_any = _probability(good, weights), _probability(unlabelled, weights)
        as_bad = -np.log1p(-p_any).mean() + prior * np.log1p(-p_good).mean()
        slope_bad = unlabelled.T @ p_any / len(unlabelled) - prior * (good.T @ p_good) / len(good)
        slope_good = prior * (good.T @ (p_good - 1)) / len(good)
        # Below zero the estimate has been overfitted: step back from there.
        weights -= rate * (slope_good + slope_bad if as_bad >= 0 else -slope_bad)
    return Model(mean, scale, weights, prior)


def learn(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit a model on a sample of ``docs``.

    ``trusted`` has the ids of good documents; any of ``docs`` may serve as
    unlabelled text. Both samples have ``sample_rows`` rows at most, the first
    by a hash of the id; only they are read in full and only their features
    reach the driver.
    """
    candidates = [ids.select(F.col(id_col).alias("chosen"), F.lit(good).alias("good"))
                  for ids, good in ((trusted, True), (docs, False))]
    sample = F.broadcast(hash_sample(candidates[0].unionByName(candidates[1]), "chosen", "good", sample_rows))

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series(list(features(texts)))

    texts = docs.select(F.col(id_col).alias("chosen"), F.col(text_col).alias("text"))
    rows = texts.join(sample, "chosen").select(
        "good", F.xxhash64("chosen").alias("place"), described(F.col("text")).alias("x")).toPandas()
    rows = rows.sort_values("place", kind="stable")
    good, unlabelled = (np.array(rows.x[rows.good == kind].tolist(), float) for kind in (True, False))
    if not len(good) or not len(unlabelled):
        width = len(CHARACTER_KINDS) + 5
        return Model(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.5)
    return fit(good, unlabelled)


def score(model: Model, text: Column) -> Column:
    """The probability, 0 to 1, that a text is good."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        x = (features(texts) - model.mean) / model.scale
        return pd.Series(_probability(_with_one(x), model.weights))

    return scored(text)
