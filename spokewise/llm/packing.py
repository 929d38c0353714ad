"""Packing of token pieces into as few sequences as possible.

How full sequences can get depends only on how many pieces there are of each
length, so the packing is planned on that histogram, whose size is bounded by the
sequence length, and never on the pieces themselves:

1. The configuration linear program asks how often to use each way of filling a
   sequence so that all pieces are covered by the fewest sequences. It is solved
   by multiplicative weights: lengths have prices, a knapsack dynamic program
   finds the best filling for each length at these prices, and lengths that are
   covered sooner than others become cheaper.
2. The amounts are rounded down to whole sequences and the program is solved again
   for what is left, until little is; the rest goes where it fits best.
3. Pieces are numbered within their length in one distributed sort. The plan says
   which numbers go to which sequences, and each piece looks up its own place.

`cut` makes the pieces: documents longer than a sequence are cut into pieces of
full length, the first of which may be shorter.

A null text is an empty one. Rows that repeat an id are documents of their own and
each has its pieces. An empty table gives an empty result and other columns are
left out.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.token_files import encode_all, new_state
from spokewise.operators.ordering import with_position
from spokewise.session import checkpoint_root

#: Linear programs solved in turn, and price updates of each. An update tries one
#: filling for each length, so few different lengths need more updates.
PROGRAMS = 8
UPDATES = 12, 60
FILLINGS = 10_000
STEP = 2.0

#: Pieces of one filling as (length, how many), longest first.
Filling = tuple[tuple[int, int], ...]


def filled(pieces: Filling) -> int:
    """Tokens in a filling."""
    return sum(length * times for length, times in pieces)


def price_fillings(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack: the best total price within each capacity, and a length to start it with (0: none).

    ``prices`` are by length; lengths without pieces have a price below 0.
    """
    capacity = len(prices) - 1
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        total = prices[1:room + 1] + best[room - 1::-1]
        first = int(total.argmax())
        if total[first] > best[room - 1]:
            best[room], choice[room] = total[first], first + 1
        else:
            best[room], choice[room] = best[room - 1], choice[room - 1]
    return best, choice


def filling(length: int, room: int, choice: np.ndarray) -> Filling:
    """The best filling with a piece of ``length`` in it and ``room`` beside."""
    pieces = Counter([length])
    while choice[room]:
        pieces[int(choice[room])] += 1
        room -= int(choice[room])
    return tuple(sorted(pieces.items(), reverse=True))


def solve(counts: np.ndarray) -> dict[Filling, float]:
    """How often to use which filling so that ``counts`` pieces of each length are covered, nearly."""
    lengths = np.flatnonzero(counts)
    rounds = min(max(UPDATES[0], FILLINGS // len(lengths)), UPDATES[1])
    prices = np.full(len(counts), -1.0)
    prices[lengths] = lengths / (len(counts) - 1)
    covered, amounts = np.zeros(len(counts)), Counter()
    for done in range(1, rounds + 1):
        _, choice = price_fillings(prices)
        behind = np.flatnonzero((covered < counts * (done / rounds)) & (counts > 0))
        for length in behind[::-1].tolist():
            missing = counts[length] * (done / rounds) - covered[length]
            if missing > 0:
                used = filling(length, len(counts) - 1 - length, choice)
                amount = missing / dict(used)[length]
                amounts[used] += amount
                for size, times in used:
                    covered[size] += amount * times
        ahead = covered[lengths] / counts[lengths] - done / rounds
        prices[lengths] *= np.exp(-STEP * np.clip(ahead, -1, 1))
    return amounts


def plan(counts: np.ndarray) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences use each; together they hold exactly ``counts`` pieces.

    ``counts[n]`` is the number of pieces of length n; the last n is the length of a sequence.
    """
    left, capacity = counts.astype(np.int64), len(counts) - 1
    used: Counter = Counter()
    for _ in range(PROGRAMS):
        if left.sum() <= 4 * np.count_nonzero(left):
            break
        amounts = solve(left)
        average = sum(filled(pieces) * amount for pieces, amount in amounts.items()) / sum(amounts.values())
        # Only those as full as the average, as the next program may fill the others better.
        for pieces, amount in amounts.items():
            whole = min(int(amount), *(int(left[n]) // k for n, k in pieces))
            if whole > 0 and filled(pieces) >= int(average):
                used[pieces] += whole
                for n, k in pieces:
                    left[n] -= whole * k
    return fill_up(used, left, capacity)


def fill_up(used: Counter, left: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """Put the pieces ``left`` over where they fit best, longest first, in new sequences if need be."""
    by_room: dict[int, Counter] = {}
    for pieces, times in used.items():
        by_room.setdefault(capacity - filled(pieces), Counter())[pieces] += times
    for length in np.flatnonzero(left)[::-1].tolist():
        number = int(left[length])
        while number:
            room = min((room for room, held in by_room.items() if room >= length and held), default=None)
            if room is None:
                room, pieces, times = capacity, (), number
            else:
                pieces, times = next(iter(by_room[room].items()))
            each = min(room // length, number)
            sequences = min(times, number // each)
            if pieces and times == sequences:
                del by_room[room][pieces]
            elif pieces:
                by_room[room][pieces] -= sequences
            more = tuple(sorted((Counter(dict(pieces)) + Counter({length: each})).items(), reverse=True))
            by_room.setdefault(room - each * length, Counter())[more] += sequences
            number -= sequences * each
    return [(pieces, times) for _, held in sorted(by_room.items()) for pieces, times in sorted(held.items())]


def pack(pieces: DataFrame, capacity: int, length_col: str = "length", order: tuple[str, ...] = ()) -> DataFrame:
    """``pieces`` with columns sequence_id and offset, the place of each piece.

    Lengths are whole numbers from 1 to ``capacity``. ``order`` names columns that
    settle which of the pieces of one length goes where, so that reruns agree.
    """
    checkpoint_root(pieces.sparkSession)
    # At most one row for each length.
    found = pieces.groupBy(length_col).count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in found:
        if length is None or not 1 <= length <= capacity:
            raise ValueError(f"a piece of length {length} does not fit sequences of {capacity}")
        counts[length] = number
    slots = np.array(sorted(_slots(plan(counts))), np.int64).reshape(-1, 5)
    before = np.cumsum(counts) - counts  # pieces that are shorter

    @F.pandas_udf("sequence_id long, offset int")
    def place(position: pd.Series, length: pd.Series) -> pd.DataFrame:
        # Slots are in the order of the pieces: by length, then by number within it.
        number = position.to_numpy() - 1
        slot = slots[np.searchsorted(before[slots[:, 0]] + slots[:, 1], number, side="right") - 1]
        within = number - before[slot[:, 0]] - slot[:, 1]
        return pd.DataFrame({"sequence_id": slot[:, 2] + within // slot[:, 4],
                             "offset": (slot[:, 3] + within % slot[:, 4] * slot[:, 0]).astype(np.int32)})

    placed = with_position(pieces, [F.col(length_col), *map(F.col, order)], "_position")
    return placed.withColumn("_place", place("_position", length_col)).select(
        *(F.col(f"`{name}`") for name in pieces.columns), "_place.sequence_id", "_place.offset")


def _slots(fillings: list[tuple[Filling, int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """(length, first number within the length, first sequence, offset, pieces a sequence)."""
    taken, sequence = Counter(), 0
    for pieces, times in fillings:
        offset = 0
        for length, each in pieces:
            yield length, taken[length], sequence, offset, each
            taken[length] += each * times
            offset += each * length
        sequence += times


def cut(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0, id_col: str = "doc_id",
        text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the token pieces of each document, end id included.

    ids_crc32 is over the piece's ids as little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(new_state(tokenizer_json))
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, coded in enumerate(encode_all(batch.column("text"), shared.value)):
                ids = coded + end
                total = len(ids) // 4
                ends = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, stop in enumerate(ends):
                    start = max(0, stop - capacity) if piece else 0
                    found.append((row, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
            numbers = np.array(found, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(numbers[0])), pa.array(numbers[1].astype(np.int32)), pa.array(numbers[2]),
                 pa.array(numbers[3]), pa.array(numbers[4])], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(pieces, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The token pieces of ``docs`` with their places in sequences of ``capacity`` tokens."""
    checkpoint_root(docs.sparkSession)
    # Stored, so that counting, sorting and placing do not tokenize again.
    pieces = cut(docs, tokenizer_json, capacity, end_id, id_col, text_col).checkpoint()
    return pack(pieces, capacity, order=("doc_id", "piece", "ids_crc32"))
