"""Chat transcripts to role-tagged turns with a hidden Markov model.

Transcripts mark speakers in many ways ("User: hi", "### Human:", "<|user|>",
"Q: hi") and sometimes not at all. Each line is in one of six states: it opens
or continues a turn of the system, the user or the assistant. A line shows its
speaker marker, if any, and a few features of the text; the model knows how
often each state shows them and follows another. The Viterbi path through a
transcript gives the roles, and the turns are written in one canonical form.

A null transcript has null turns and an empty one none. Blank lines at the ends
of a turn are cut. Transcripts are read whole; repeated rows get equal answers
and other columns are kept as they are. An empty table gives an empty result.
Without labelled lines to learn from, a transcript is one turn of the system.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: An opening line has a plus sign behind its role.
STATES = tuple(role + sign for role in ROLES for sign in ("+", ""))
#: Words in brackets or stars, behind hashes, or before a colon, at the start of a line.
MARKER = re.compile(
    r"\s*+(?:(?:<\|?|\[|\*\*)\s*+(\w++(?: \w++)*+)\s*+:?\s*+(?:\|?>|\]|\*\*):?|#*+\s*+(\w++(?: \w++)*+)\s*+:)(?=\s|$)\s?")
#: Markers are told apart by this many slots, so that a model is as small for millions of names.
MARKER_SLOTS = 1 << 16
NO_MARKER = "(none)"


def marker_slot(marker: re.Match) -> str:
    """The slot of a marker's name, whatever its case."""
    return str(crc32((marker[1] or marker[2]).lower().encode()) % MARKER_SLOTS)


class Model(NamedTuple):
    start: np.ndarray  # log chance of each state for a first line
    follow: np.ndarray  # of each state (columns) after another (rows)
    shown: list[dict[str, np.ndarray]]  # per feature and value, in each state
    unseen: list[np.ndarray]  # per feature, for any other value


def line_features(line: str, after_blank: bool) -> tuple[str, ...]:
    """The line's marker and what else may tell who speaks."""
    marker = MARKER.match(line)
    name = marker_slot(marker) if marker else NO_MARKER
    text = line[marker.end():] if marker else line
    return name, "blank before" if after_blank else "no blank", (
        "empty" if not text.strip() else "question" if text.rstrip().endswith("?") else "text"
    ), str(int(math.log2(len(text) + 1)) // 2)


def _described(lines: list[str]) -> list[tuple[str, ...]]:
    return [line_features(line, i > 0 and not lines[i - 1].strip()) for i, line in enumerate(lines)]


def learn(transcripts: DataFrame, text_col: str = "transcript", states_col: str = "line_states") -> Model:
    """Count features and transitions in transcripts whose lines have known states.

    ``states_col`` holds one of STATES for each line; anything else means that
    the line goes on with the turn before it. Tasks count their own
    transcripts first, so one row for each thing seen reaches the driver.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: dict[tuple, int] = {}
            for text, states in frame.itertuples(index=False):
                lines = text.split("\n")
                previous = "(start)"
                for features, state in zip(_described(lines), states, strict=False):
                    if state not in STATES:
                        state = previous.rstrip("+")
                    for key in [("follow", previous, state), *((str(i), x, state) for i, x in enumerate(features))]:
                        seen[key] = seen.get(key, 0) + 1
                    previous = state
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["kind", "value", "state", "n"])

    rows = transcripts.select(text_col, states_col).dropna()
    counts = rows.mapInPandas(count, "kind string, value string, state string, n long").where(
        F.col("state").isin(*STATES)).groupBy("kind", "value").pivot("state", list(STATES)).sum("n").fillna(0)
    table: dict[str, dict[str, np.ndarray]] = {}
    for row in counts.toLocalIterator():  # MARKER_SLOTS rows and a few more at most
        table.setdefault(row.kind, {})[row.value] = np.array(row[2:], float)
    follow = np.array([table.get("follow", {}).get(state, np.zeros(len(STATES))) for state in ("(start)", *STATES)]) + 0.1
    follow = np.log(follow / follow.sum(axis=1, keepdims=True))
    if not table:  # a start of the system's turn, then more of it
        follow[:, 1:] = -50
        follow[1:, :2] = [-50, 0]
    shown, unseen = [], []
    for number in range(len(line_features("", False))):
        values, smooth = table.get(str(number), {}), 0.1
        seen = sum(values.values(), np.zeros(len(STATES)))
        # A state that never occurred shows nothing more readily than the others.
        all_of = np.where(seen > 0, seen, seen.max()) + smooth * (len(values) + 1)
        shown.append({value: np.log((n + smooth) / all_of) for value, n in values.items()})
        unseen.append(np.log(smooth / all_of))
    return Model(follow[0], follow[1:], shown, unseen)


def line_states(lines: list[str], model: Model) -> list[str]:
    """The most likely states of a transcript's lines."""
    back, score = [], None
    for features in _described(lines):
        emitted = sum(known.get(x, other) for x, known, other in zip(features, model.shown, model.unseen, strict=True))
        if score is None:
            score = model.start + emitted
        else:
            ways = score[:, None] + model.follow
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + emitted
    path = [int(score.argmax())]
    for best in reversed(back):
        path.append(int(best[path[-1]]))
    return [STATES[i] for i in reversed(path)]


def turns(text: str, model: Model) -> list[dict[str, str]]:
    """Role and text of each turn, without the markers."""
    found: list[tuple[str, list[str]]] = []
    lines = text.split("\n") if text.strip() else []
    for line, state in zip(lines, line_states(lines, model) if lines else [], strict=True):
        role = state.rstrip("+")
        if state.endswith("+") or not found or found[-1][0] != role:
            marker = MARKER.match(line)
            known = marker and marker_slot(marker) in model.shown[0]
            found.append((role, [line[marker.end():] if known else line]))
        else:
            found[-1][1].append(line)
    return [{"role": role, "text": "\n".join(lines).strip("\n")} for role, lines in found]


def render(found: list[dict[str, str]]) -> str:
    """Turns in canonical form; a text can't open or close a turn itself."""
    return "".join(f"<|{turn['role']}|>\n{turn['text'].replace('<|', '< |')}<|end|>\n" for turn in found)


def parse(model: Model, text: Column) -> Column:
    """A struct of turns (role, text) and chat, their canonical form."""
    @F.pandas_udf("turns array<struct<role string, text string>>, chat string")
    def parsed(texts: pd.Series) -> pd.DataFrame:
        found = [None if text is None else turns(text, model) for text in texts]
        return pd.DataFrame({"turns": pd.Series(found, dtype=object),
                             "chat": pd.Series([None if x is None else render(x) for x in found], dtype=object)})

    return parsed(text)
