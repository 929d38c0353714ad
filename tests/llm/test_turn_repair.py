"""Conversation repair against a plain search over all cheap edits."""

from __future__ import annotations

import hashlib
import heapq
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm import turn_repair as tr

SOUND_ROLES = re.compile("(s?(ua)+)?")


def faults(turns):
    """The first fault of each (role, text)."""
    seen, found = set(), []
    for role, text in turns:
        body = text.strip(tr.SPACES)
        found.append("b" if not body else "d" if (role, text) in seen else "-" if body[-1] in ".!?" else "t")
        seen.add((role, text))
    return found


def cheapest(initials, marks):
    """(cost, edits, roles) by a search that tries every edit, cheapest and ASCII-least first."""
    todo, done = [(0, "", 0, "")], set()
    while todo:
        cost, audit, at, roles = heapq.heappop(todo)
        if at == len(initials) and SOUND_ROLES.fullmatch(roles):
            return cost, audit, roles
        # What may follow depends on whether there is a turn yet and on the last role.
        if (at, roles[-1:]) in done or not SOUND_ROLES.fullmatch(roles + {"": "", "s": "ua", "u": "a", "a": ""}.get(roles[-1:], "x")):
            continue
        done.add((at, roles[-1:]))
        for role in "ua":
            heapq.heappush(todo, (cost + 2, audit + "I", at, roles + role))
        if at < len(initials):
            heapq.heappush(todo, (cost + 3, audit + "D", at + 1, roles))
            if marks[at] in "-t":
                extra = marks[at] == "t"
                heapq.heappush(todo, (cost + extra, audit + "K", at + 1, roles + initials[at]))
                for role in "ua":
                    heapq.heappush(todo, (cost + 2 + extra, audit + "R", at + 1, roles + role))
    raise AssertionError("some repair always exists")


@settings(max_examples=500, deadline=None)
@given(codes=st.lists(st.tuples(st.sampled_from("suua" "a?"), st.sampled_from("---bdt")), min_size=1, max_size=12),
       cut=st.integers(1, 12))
def test_blocks_find_the_least_of_the_cheapest_repairs(codes, cut):
    blocks = ["".join(map("".join, codes[i:i + cut])) for i in range(0, len(codes), cut)]
    states = tr.join_blocks([tr.block_table(x) for x in blocks])
    edits = [x for block, a, b in zip(blocks, states, states[1:]) for x in tr.block_edits(block, a, b)]
    audit = tr.letters("".join(edits) + tr.CLOSING[states[-1]])
    cost, expected, _ = cheapest("".join(a.replace("?", "x") for a, _ in codes), [b for _, b in codes])
    assert audit == expected
    assert cost == 2 * audit.count("I") + 2 * audit.count("R") + 3 * audit.count("D") + sum(
        fault == "t" and "D" not in edit for (_, fault), edit in zip(codes, edits))


def expected_rows(conversations):
    for conv_id, turns in conversations.items():
        turns = sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "", x[2] or ""))
        plain = [(role or "", text or "") for _, role, text in turns]
        marks, initials = faults(plain), [role[:1] or "?" for role, _ in plain]
        cost, audit, _ = cheapest([x if x in "sua" else "x" for x in initials], marks)
        lines, left = [], iter(plain)
        for edit in audit:
            last = lines[-1][0][:1] if lines else ""
            following = "assistant" if last == "u" else "user"
            role, text = (following, "") if edit == "I" else next(left)
            if edit != "D":
                lines.append((following if edit == "R" else role, text))
        pairs = [a + b for a, b in zip(initials, initials[1:])]
        yield (conv_id, marks.count("b"), marks.count("d"), marks.count("t"), sum(x not in ("su", "ua", "au") for x in pairs),
               cost, audit), hashlib.sha256("\n".join(map(":".join, lines)).encode()).hexdigest() if lines else None


# Made-up turns with every kind of damage.
CONVERSATIONS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Good day!")],
    2: [(0, "assistant", "Late."), (1, "assistant", "Late."), (1, "assistant", "Late."), (5, "user", "cut of")],
    3: [(None, "user", "No turn."), (3, None, None), (3, "user", "No turn."), (4, "tool", "x.")],
    4: [(0, "user", "")],
    5: [(i, "user" if i % 3 else "assistant", f"Turn {i}." + "" * i) for i in range(40)],
    6: [(i, "user", "Again.") for i in range(30)],
    7: [(0, "system", "Alone.")],
    8: [(0, "user", "A very long text " * 20_000 + "."), (1, "assistant", " \n\t")],
}


@pytest.mark.parametrize("block_turns", [3, 256])
def test_repair(spark, block_turns):
    rows = [(c, *turn, "x") for c, turns in CONVERSATIONS.items() for turn in turns] + [(None, 0, "user", "Left out.", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position string")
    repaired = tr.repair(table, block_turns)
    expected = list(expected_rows(CONVERSATIONS))
    assert sorted(map(tuple, repaired.conversations.collect())) == [row for row, _ in expected]
    assert dict(map(tuple, tr.hashes(repaired.turns).collect())) == {row[0]: digest for row, digest in expected if digest}


def test_no_conversations(spark):
    repaired = tr.repair(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert repaired.turns.count() == repaired.conversations.count() == tr.hashes(repaired.turns).count() == 0
