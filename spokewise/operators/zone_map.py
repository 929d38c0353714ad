"""A lighter zone map whose neighbours still meet exactly.

Zones are not simplified one by one: a border point is one row for all rings that run
through it, so it stays in all of them or leaves all. A point where other than two
border lines meet, or where the zones along the border change, always stays.

Points leave in turns. One may leave if all points that the new segment stands for lie
within the tolerance of it, if the segment is no border yet, and if no other point lies
in the triangle that it cuts off; then nothing can cross or touch it that did not
before, and no island changes sides. Points that may leave claim themselves and both
neighbours, and those that win all three go at once. When none is left, no further
point could go.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.joins import materialize

#: Side of the squares that points are filed under, in tolerances.
SQUARE = 8


def _turn(a: Column, b: Column, c: Column) -> Column:
    """Above 0 if c lies left of the line from a to b, below 0 if right."""
    return (b["x"] - a["x"]) * (c["y"] - a["y"]) - (b["y"] - a["y"]) * (c["x"] - a["x"])


def _off_segment(p: Column, a: Column, b: Column) -> Column:
    """Distance of p from the segment from a to b."""
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    along = ((p["x"] - a["x"]) * dx + (p["y"] - a["y"]) * dy) / (dx * dx + dy * dy)
    along = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    return F.hypot(p["x"] - a["x"] - along * dx, p["y"] - a["y"] - along * dy)


def ring_points(zones: DataFrame) -> DataFrame:
    """``zone, part, ring, place, p, before, after``: each vertex with its neighbours, the closing one left out."""
    rings = zones.select("zone", F.posexplode("coordinates").alias("part", "rings")).select(
        "zone", "part", F.posexplode("rings").alias("ring", "line"))
    points = F.transform("line", lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))
    closed = (F.size("line") > 1) & (F.element_at("p", 1) == F.element_at("p", -1))
    line = rings.withColumn("p", points).withColumn("p", F.when(closed, F.slice("p", 1, F.size("p") - 1)).otherwise(F.col("p")))
    n = F.size("p")
    around = F.transform("p", lambda v, i: F.struct(
        v.alias("p"), F.get("p", (i + n - 1) % n).alias("before"), F.get("p", (i + 1) % n).alias("after")))
    return line.select("zone", "part", "ring", F.posexplode(around).alias("place", "v")).select("zone", "part", "ring", "place", "v.*")


def _border_points(vertices: DataFrame) -> DataFrame:
    """``p, free, near``: each point once, with its neighbours and the points left out on the way there."""
    pair = F.array_sort(F.array("before", "after"))
    nothing = F.slice(F.array("p"), 1, 0)
    return vertices.groupBy("p").agg(F.collect_set(pair).alias("pairs")).select(
        "p", ((F.size("pairs") == 1) & (F.size(F.array_distinct(F.flatten("pairs"))) == 2)).alias("free"),
        F.transform(F.array_distinct(F.flatten("pairs")), lambda to: F.struct(to.alias("to"), nothing.alias("gone"))).alias("near"))


def _squares(segments: DataFrame, tolerance: float) -> DataFrame:
    """Segments ``a, b`` with each square, ``column`` and ``row``, that lies within the tolerance of them."""
    side = tolerance * SQUARE
    a, b = F.col("a"), F.col("b")
    west, east = F.least(a["x"], b["x"]), F.greatest(a["x"], b["x"])

    def height(x: Column, upright: Column) -> Column:
        x = F.least(F.greatest(x, west), east)
        return F.when(a["x"] == b["x"], upright).otherwise(a["y"] + (b["y"] - a["y"]) * (x - a["x"]) / (b["x"] - a["x"]))

    def numbers(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(F.floor((low - tolerance) / side), F.floor((high + tolerance) / side)))

    ends = [height(F.col("column") * side - tolerance, a["y"]), height((F.col("column") + 1) * side + tolerance, b["y"])]
    return segments.withColumn("column", numbers(west, east)).withColumn("row", numbers(F.least(*ends), F.greatest(*ends)))


def _may_leave(points: DataFrame, tolerance: float) -> DataFrame:
    """``p, a, b, gone``: points that can be left out now, their neighbours and what the segment a-b replaces."""
    near = F.col("near")
    found = points.where("free").select(
        "p", near[0]["to"].alias("a"), near[1]["to"].alias("b"),
        F.concat(near[0]["gone"], F.array("p"), near[1]["gone"]).alias("gone")).where("a != b").where(
        F.forall("gone", lambda v: _off_segment(v, F.col("a"), F.col("b")) <= tolerance))
    borders = points.select(F.col("p").alias("a"), F.explode("near.to").alias("b"))
    found = found.join(borders, ["a", "b"], "left_anti")
    side = tolerance * SQUARE
    others = points.select(F.col("p").alias("other"), F.floor(F.col("p.x") / side).alias("column"), F.floor(F.col("p.y") / side).alias("row"))
    p, a, b, other = (F.col(name) for name in ("p", "a", "b", "other"))
    turns = [_turn(a, p, other), _turn(p, b, other), _turn(b, a, other)]
    slack = 1e-9 * tolerance * tolerance
    within = (F.least(*turns) >= -slack) | (F.greatest(*turns) <= slack)
    for axis in "xy":
        within &= other[axis].between(F.least(p[axis], a[axis], b[axis]), F.greatest(p[axis], a[axis], b[axis]))
    blocked = _squares(found.select("p", "a", "b"), tolerance).join(others, ["column", "row"]).where(
        within & (other != p) & (other != a) & (other != b)).select("p").distinct()
    return found.join(blocked, "p", "left_anti")


def _leave(points: DataFrame, leaving: DataFrame) -> DataFrame:
    """Join the neighbours of the points that leave; each point has one such neighbour at most."""
    changes = leaving.select(F.col("p").alias("old"), F.explode(F.array(
        F.struct(F.col("a").alias("p"), F.struct(F.col("b").alias("to"), "gone").alias("new")),
        F.struct(F.col("b").alias("p"), F.struct(F.col("a").alias("to"), "gone").alias("new")))).alias("c")).select("old", "c.*")
    return points.join(leaving.select("p"), "p", "left_anti").join(changes, "p", "left").select(
        "p", "free", F.when(F.col("old").isNull(), F.col("near")).otherwise(
            F.transform("near", lambda n: F.when(n["to"] == F.col("old"), F.col("new")).otherwise(n))).alias("near"))


def simplified_zones(zones: DataFrame, tolerance: float) -> DataFrame:
    """``zones`` with fewer vertices in ``coordinates``; other columns, parts and rings stay.

    ``coordinates`` are those of a MultiPolygon, taken as a plane; null ones stay null.
    """
    zones = materialize(zones.withColumn("zone", F.monotonically_increasing_id()))
    vertices = materialize(ring_points(zones))
    points = materialize(_border_points(vertices))
    for number in count():
        open_ = materialize(_may_leave(points, tolerance).withColumn("turn", F.xxhash64("p", F.lit(number))))
        if open_.isEmpty():
            break
        claims = open_.select("turn", F.explode(F.array("p", "a", "b")).alias("claimed")).groupBy("claimed").agg(F.min("turn").alias("turn"))
        won = claims.groupBy("turn").count().where("count = 3").select("turn")
        points = materialize(_leave(points, open_.join(won, "turn", "left_semi")))
    kept = vertices.join(points.select("p"), "p", "left_semi")
    line = F.transform(F.array_sort(F.collect_list(F.struct("place", "p"))), lambda v: F.array(v["p"]["x"], v["p"]["y"]))
    rings = kept.groupBy("zone", "part", "ring").agg(line.alias("line")).withColumn("line", F.concat("line", F.slice("line", 1, 1)))
    parts = rings.groupBy("zone", "part").agg(F.array_sort(F.collect_list(F.struct("ring", "line"))).alias("rings"))
    whole = parts.groupBy("zone").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("part", "rings"))), lambda part: part["rings"]["line"]).alias("lighter"))
    return zones.join(whole, "zone", "left").withColumn("coordinates", F.coalesce("lighter", "coordinates")).drop("zone", "lighter")
