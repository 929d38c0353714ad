"""The lighter zone map, held to its laws by loops over all segments. Coordinates count in whole millionths."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from spokewise.operators.zone_map import simplified_zones
from spokewise.sources.tables import TableSet
from spokewise.sources.zones import geojson_zone_scan

TOLERANCE = 0.0005


def _rings(coordinates):
    return [[tuple(round(x * 1e6) for x in v) for v in ring] for part in coordinates for ring in part]


def _side(a, b, c):
    return np.sign((b[..., 0] - a[..., 0]) * (c[..., 1] - a[..., 1]) - (b[..., 1] - a[..., 1]) * (c[..., 0] - a[..., 0]))


def _meeting(a, b, starts, ends):
    """Which segments meet the one from a to b anywhere but in a common end that they only share."""
    a, b = np.array(a), np.array(b)
    sides = _side(a, b, starts), _side(a, b, ends), _side(starts, ends, a), _side(starts, ends, b)
    near = ((np.minimum(starts, ends) <= np.maximum(a, b)) & (np.maximum(starts, ends) >= np.minimum(a, b))).all(axis=1)
    meet = near & (sides[0] * sides[1] <= 0) & (sides[2] * sides[3] <= 0)
    common = [(p == q).all(axis=1) for p in (starts, ends) for q in (a, b)]
    bent = np.any(common, axis=0) & (np.abs(np.stack(sides)).sum(axis=0) == 2)
    return meet & ~bent


def _check(before, after):
    assert [len(part) for part in before] == [len(part) for part in after]
    old, new = _rings(_parts(before)), _rings(_parts(after))
    left_out, kept, around, edges = defaultdict(set), set(), defaultdict(set), set()
    for was, now in zip(old, new, strict=True):
        assert now[0] == now[-1] and len(set(now)) >= 3
        was, now = was[:-1], now[:-1]
        places = [was.index(v) for v in now]
        assert places == sorted(places)
        kept |= set(now)
        for i, (start, end) in enumerate(zip(places, places[1:] + [places[0] + len(was)], strict=True)):
            a, b = now[i], now[(i + 1) % len(now)]
            gone = {was[j % len(was)] for j in range(start + 1, end)}
            left_out[frozenset((a, b))] |= gone
            assert all(_off(v, a, b) <= TOLERANCE * 1e6 * (1 + 1e-9) for v in gone)
            edges.add(frozenset((a, b)))
        for i, v in enumerate(now):
            around[v].add(frozenset((now[i - 1], now[(i + 1) % len(now)])))
    assert not kept & set().union(*left_out.values())
    pairs = [tuple(edge) for edge in edges]
    starts, ends = np.array([a for a, _ in pairs]), np.array([b for _, b in pairs])
    for a, b in pairs:
        assert _meeting(a, b, starts, ends).sum() == 1  # itself
    for v, pair in around.items():  # no further point could go
        if len(pair) == 1:
            a, b = next(iter(pair))
            gone = left_out[frozenset((a, v))] | left_out[frozenset((v, b))] | {v}
            others = ~((starts == v).all(axis=1) | (ends == v).all(axis=1))
            assert any(_off(p, a, b) > TOLERANCE * 1e6 * (1 - 1e-9) for p in gone) or _meeting(a, b, starts[others], ends[others]).any()
    return len(kept)


def _parts(zones):
    return [part for zone in zones for part in zone]


def _off(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    along = min(1, max(0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy)))
    return math.hypot(p[0] - a[0] - along * dx, p[1] - a[1] - along * dy)


def test_small_islands_holes_and_rows_without_a_shape(spark):
    # Made up: two squares with a bent common border, a tiny island in the bend, a hole, a repeated row, no shape.
    left = [[[0.0, 0.0], [0.01, 0.0], [0.0104, 0.005], [0.01, 0.01], [0.0, 0.01], [0.0, 0.005], [0.0, 0.0]],
            [[0.002, 0.002], [0.002, 0.0021], [0.0021, 0.0021], [0.0021, 0.002], [0.002, 0.002]]]
    right = [[[0.01, 0.0], [0.02, 0.0], [0.02, 0.01], [0.01, 0.01], [0.0104, 0.005], [0.01, 0.0]]]
    island = [[[0.0101, 0.005], [0.0102, 0.005], [0.0102, 0.0051], [0.0101, 0.005]]]
    rows = [("L", [left]), ("R", [right]), ("I", [island]), ("I", [island]), ("none", None)]
    kind = "ntacode string, coordinates array<array<array<array<double>>>>"
    found = simplified_zones(spark.createDataFrame(rows, kind), TOLERANCE).collect()
    assert sorted(row.ntacode for row in found) == ["I", "I", "L", "R", "none"]
    light = {row.ntacode: row.coordinates for row in found}
    assert light["none"] is None and light["I"] == [island]
    assert [0.0104, 0.005] in light["L"][0][0] and [0.0104, 0.005] in light["R"][0][0]  # or the island would change sides
    assert [0.0, 0.005] not in light["L"][0][0] and len(light["L"][0][1]) == 4
    assert simplified_zones(spark.createDataFrame([], kind), TOLERANCE).count() == 0
