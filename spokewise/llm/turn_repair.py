"""Repair of damaged conversations with the fewest and lightest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Roles count by their first letter (s, u, a). Each
turn of a conversation may be kept (K, free), given the role user or assistant
(R, 2) or deleted (D, 3), and empty user and assistant turns may be inserted
anywhere (I, 2). Blank turns, and turns whose role and text were seen earlier in
the conversation, must be deleted; a turn that breaks off without ``.``, ``!`` or
``?`` costs 1 more if it stays. Of the cheapest repairs the one whose edits come
first in ASCII order counts.

What may follow depends on one of four states: nothing yet, or a system, user
or assistant turn last. Hirschberg's divide and conquer finds the edits in
linear space: costs of reaching each state at the middle, from the front, meet
the costs of going on from it, from the back; the best crossing is fixed, then
each half is solved alone. The first cuts lie between blocks of turns that Spark
holds apart: each block is summed up as a table of costs from state to state,
the crossings between blocks follow from these tables, and then all blocks are
solved at once. So a conversation of any length is shared by many tasks.

Turns go by ``turn``, nulls first, then by role and text. A null role or text
is an empty one; rows without a conversation id are left out. Repeated rows are
duplicates. Other columns are left out, and an empty table gives empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.ordering import with_position
from spokewise.session import checkpoint_root

BLOCK_TURNS = 256
SPACES = " \t\n\x0b\x0c\r"
#: States: nothing yet, or the last turn is a system, user or assistant turn.
STATES = range(4)
STATE_OF = {"s": 1, "u": 2, "a": 3}
MAY_FOLLOW = ("su", "u", "a", "u")
#: An impossible way.
NEVER = 1 << 60
#: What is wrong with a turn: nothing, blank, duplicate, truncated.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

#: From each state to each state: the cost, and the place of its edits in ASCII order
#: among those that start from the same state.
Table = tuple[tuple[tuple[int, int], ...], ...]


class Repair(NamedTuple):
    """``turns``: conv_id, position, step, role, text of the repaired conversations.
    ``conversations``: conv_id, blank, duplicate, truncated, illegal, cost and audit (all edits)."""

    turns: DataFrame
    conversations: DataFrame


def inserts(state: int) -> list[tuple[int, str, int]]:
    """(cost, edits, state) of inserting no, one or two turns."""
    ways = [(0, "", state)]
    for _ in range(2):
        cost, edits, at = ways[-1]
        role = MAY_FOLLOW[at][-1]
        ways.append((cost + 2, f"{edits}I{role}", STATE_OF[role]))
    return ways


def letters(edits: str) -> str:
    """The edits alone, without the roles that stand after I and R."""
    return "".join(x for x in edits if x.isupper())


def ways_past(initial: str, fault: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The best (cost, edits) from state to state past one turn, inserts before it included."""
    ways: dict[tuple[int, int], tuple[int, str]] = {(state, state): (3, "D") for state in STATES}
    if fault not in (BLANK, DUPLICATE):
        for state in STATES:
            for cost, edits, at in inserts(state):
                cost += fault == TRUNCATED
                options = [(cost + 2, f"{edits}R{role}", role) for role in MAY_FOLLOW[at] if role != "s"]
                if initial in MAY_FOLLOW[at]:
                    options.append((cost, f"{edits}K", initial))
                for total, made, role in options:
                    key = state, STATE_OF[role]
                    ways[key] = min(ways.get(key, (NEVER, "")), (total, made), key=lambda x: (x[0], letters(x[1])))
    return ways


def turn_table(ways: dict[tuple[int, int], tuple[int, str]]) -> Table:
    rows = []
    for state in STATES:
        order = sorted((x for x in STATES if (state, x) in ways), key=lambda x: letters(ways[state, x][1]))
        rows.append(tuple((ways[state, x][0], order.index(x)) if x in order else (NEVER, 0) for x in STATES))
    return tuple(rows)


#: By role initial and fault.
WAYS = {initial + fault: ways_past(initial, fault) for initial in "sua?" for fault in "-bdt"}
TABLES = {code: turn_table(ways) for code, ways in WAYS.items()}


def ahead(tables: Sequence[Table], start: int) -> list[tuple[int, int]]:
    """(cost, place in ASCII order) of reaching each state from ``start``.

    Edits that lead to different states differ before either ends, as each
    ends with what happens to the last turn; so places can be carried along.
    """
    now = [(0, 0) if state == start else (NEVER, 0) for state in STATES]
    for table in tables:
        found = [min((min(now[q][0] + table[q][x][0], NEVER), now[q][1], table[q][x][1]) for q in STATES) for x in STATES]
        order = sorted(x[1:] for x in found)
        now = [(cost, order.index((place, last))) for cost, place, last in found]
    return now


def behind(tables: Sequence[Table], ends: Sequence[int]) -> Sequence[int]:
    """The cost of going on from each state, where ``ends`` is what each last state costs."""
    for table in reversed(tables):
        ends = [min(min(table[state][x][0] + ends[x] for x in STATES), NEVER) for state in STATES]
    return ends


def crossings(tables: Sequence[Table], start: int, ends: Sequence[int]) -> list[int]:
    """The state after each of ``tables`` on the best way."""
    if len(tables) == 1:
        (row,) = tables
        return [min(STATES, key=lambda x: (row[start][x][0] + ends[x], row[start][x][1]))]
    middle = len(tables) // 2
    front, back = ahead(tables[:middle], start), behind(tables[middle:], ends)
    cross = min(STATES, key=lambda x: (front[x][0] + back[x], front[x][1]))
    only = [0 if state == cross else NEVER for state in STATES]
    return crossings(tables[:middle], start, only) + crossings(tables[middle:], cross, ends)


#: How a conversation may end: as it is, or with the inserts that complete it.
CLOSING = ("", "IuIa", "Ia", "")
CLOSING_COST = (0, 4, 2, 0)


def _split(codes: str) -> list[str]:
    return [codes[i:i + 2] for i in range(0, len(codes), 2)]


def block_table(codes: str) -> list[int]:
    """A block's costs and places from state to state, as 32 numbers.

    ``codes`` has two characters for each turn: role initial and fault.
    """
    return [number for start in STATES for pair in ahead([TABLES[x] for x in _split(codes)], start) for number in pair]


def block_edits(codes: str, start: int, end: int) -> list[str]:
    """The edits at each turn of a block that leads from ``start`` to ``end``."""
    only = [0 if state == end else NEVER for state in STATES]
    turns = _split(codes)
    path = [start, *crossings([TABLES[x] for x in turns], start, only)]
    return [WAYS[turn][way][1] for turn, way in zip(turns, pairwise(path), strict=True)]


def join_blocks(numbers: Sequence[Sequence[int]]) -> list[int]:
    """The state before the first block and after each block of a conversation."""
    tables = []
    for flat in numbers:
        pairs = [(int(flat[i]), int(flat[i + 1])) for i in range(0, 32, 2)]
        tables.append(tuple(tuple(pairs[4 * state:4 * state + 4]) for state in STATES))
    return [0, *crossings(tables, 0, CLOSING_COST)]


def _with_faults(turns: DataFrame) -> DataFrame:
    """Distinct turns with ``copies`` and ``fault``, the fault of the first copy."""
    rows = turns.where("conv_id is not null").groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    # Stored, so that the join below can split a conversation that says one thing very often.
    said = rows.groupBy("conv_id", "role", "digest").agg(
        F.min(F.struct("turn")).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times").checkpoint()
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    earlier = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    return rows.join(said, ["conv_id", "role", "digest"], "left").select(
        "conv_id", "turn", "role", "text", "copies",
        F.when(last == "", BLANK).when(earlier, DUPLICATE).when(last.isin(*".!?"), SOUND).otherwise(TRUNCATED).alias("fault"))


def _in_order(item: str, by: str = "position") -> Column:
    pairs = F.struct(F.col(by).alias("at"), F.col(item).alias("item"))
    return F.transform(F.array_sort(F.collect_list(pairs)), lambda x: x["item"])


def repair(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> Repair:
    """Repair conversations given as ``conv_id, turn, role, text``."""
    checkpoint_root(turns.sparkSession)
    plain = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    initial = F.substring("role", 1, 1)
    rows = with_position(_with_faults(plain), [F.col(x) for x in ("conv_id", "turn", "role", "text")]).withColumns({
        "block": F.floor(F.col("position") / block_turns),
        "code": F.concat(F.when(initial.isin(*STATE_OF), initial).otherwise("?"), "fault")})

    # Most conversations are short and alike, so each kind is solved once a batch.
    @F.pandas_udf("array<long>")
    def table_of(codes: pd.Series) -> pd.Series:
        return codes.map({x: block_table(x) for x in codes.unique()})

    @F.pandas_udf("array<int>")
    def states_of(blocks: pd.Series) -> pd.Series:
        return pd.Series([join_blocks(x) for x in blocks])

    @F.pandas_udf("array<string>")
    def edits_of(codes: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
        kinds = list(zip(codes, start, end, strict=True))
        solved = {kind: block_edits(*kind) for kind in set(kinds)}
        return pd.Series([solved[kind] for kind in kinds])

    blocks = rows.groupBy("conv_id", "block").agg(
        F.array_join(_in_order("code"), "").alias("codes"), F.min("position").alias("first")).withColumn(
        "numbers", table_of("codes")).checkpoint()
    joined = blocks.groupBy("conv_id").agg(
        _in_order("block", "block").alias("blocks"), _in_order("numbers", "block").alias("numbers")).withColumn(
        "states", states_of("numbers"))
    ways = joined.select("conv_id", "states", F.posexplode("blocks").alias("i", "block")).select(
        "conv_id", "block", F.get("states", F.col("i")).alias("start"), F.get("states", F.col("i") + 1).alias("end"),
        (F.col("i") + 2 == F.size("states")).alias("closes"))
    solved = blocks.join(ways, ["conv_id", "block"]).select(
        "conv_id", "block", "first", edits_of("codes", "start", "end").alias("edits"),
        F.when(F.col("closes"), F.get(F.array(*map(F.lit, CLOSING)), F.col("end"))).otherwise("").alias("closing"))
    place = (F.col("position") - F.col("first")).cast("int")
    # Further copies of a turn are deleted.
    made = F.concat(F.get("edits", place), F.repeat(F.lit("D"), (F.col("copies") - 1).cast("int")),
                    F.when(place + 1 == F.size("edits"), F.col("closing")).otherwise(""))
    edited = rows.join(solved, ["conv_id", "block"]).withColumn("made", made).drop("edits", "closing").checkpoint()
    return Repair(_repaired_turns(edited), _audits(edited))


def _repaired_turns(edited: DataFrame) -> DataFrame:
    steps = edited.select("conv_id", "position", "role", "text", F.posexplode(
        F.regexp_extract_all("made", F.lit("([IKR][ua]?)"))).alias("step", "edit"))
    role = F.when(F.col("edit").endswith("u"), "user").when(F.col("edit").endswith("a"), "assistant").otherwise(F.col("role"))
    return steps.select("conv_id", "position", "step", role.alias("role"),
                        F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias("text"))


def _audits(edited: DataFrame) -> DataFrame:
    audit = F.regexp_replace("made", "[a-z]", "")
    more = F.col("copies") - 1

    def count(fault: str) -> Column:
        return F.when(F.col("fault") == fault, 1).otherwise(0)

    blank = F.when(F.col("fault") == BLANK, F.col("copies")).otherwise(0)
    stays = (F.col("fault") == TRUNCATED) & F.col("made").rlike("[KR]")
    rows = edited.select(
        "conv_id", "block", "position", audit.alias("audit"), F.substring("code", 1, 1).alias("initial"),
        blank.alias("blank"), (count(DUPLICATE) + F.when(F.col("fault") == BLANK, 0).otherwise(more)).alias("duplicate"),
        count(TRUNCATED).alias("truncated"), more.alias("alike"),
        (2 * F.regexp_count("made", F.lit("[IR]")) + 3 * F.regexp_count("made", F.lit("D")) + stays.cast("int")).alias("cost"))
    sums = ["blank", "duplicate", "truncated", "alike", "cost"]
    blocks = rows.groupBy("conv_id", "block").agg(
        F.array_join(_in_order("audit"), "").alias("audit"), F.array_join(_in_order("initial"), "").alias("initials"),
        *(F.sum(name).alias(name) for name in sums))
    whole = blocks.groupBy("conv_id").agg(
        F.array_join(_in_order("audit", "block"), "").alias("audit"),
        F.array_join(_in_order("initials", "block"), "").alias("initials"), *(F.sum(name).alias(name) for name in sums))
    # Pairs overlap, so a match looks at the next turn without taking it.
    illegal = F.length("initials") - 1 - F.regexp_count("initials", F.lit("[sa](?=u)|u(?=a)")) + F.col("alike")
    return whole.select("conv_id", "blank", "duplicate", "truncated", illegal.cast("long").alias("illegal"), "cost", "audit")


def hashes(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of each repaired conversation, written as lines of ``role:text``.

    A hash needs the lines in order, so one task reads a conversation; it holds
    one batch of rows at a time.
    """
    lines = turns.select("conv_id", "position", "step", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, running = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if running is None or conv_id != at:
                    if running is not None:
                        done.append((at, running.hexdigest()))
                    at, running = conv_id, hashlib.sha256(line)
                else:
                    running.update(b"\n" + line)
            yield rows(done, batch)
        if running is not None:
            yield rows([(at, running.hexdigest())], batch)

    def rows(done: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in done], batch.column("conv_id").type), pa.array([x[1] for x in done], pa.string())],
            names=["conv_id", "sha256"])

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "position", "step").mapInArrow(
        hashed, f"conv_id {id_type}, sha256 string")
