"""Zones of trip ends, at the scale of trips.

A map has few zones and many trips, so most trips should not meet a zone's border.
The map is divided into square cells. A cell that no border touches lies in the
same zones as its centre, which is found once per cell; a trip end there takes
them in a broadcast lookup. Only ends in cells on a border are tested against the
zones' edges, each distinct point once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.joins import bounded_broadcast, materialize
from spokewise.operators.spatial import point_zone_matches, zone_edges

CELL = 2.0 ** -9  # degrees; a power of two keeps floor(x / CELL) exact
#: More than rounding can move the place where an edge crosses a row of cells.
MARGIN = 1e-9


def _cell(value: Column | str, cell: float) -> Column:
    return F.floor((F.col(value) if isinstance(value, str) else value) / cell)


def border_cells(zones: DataFrame, cell: float = CELL) -> DataFrame:
    """Distinct ``cx, cy`` of the cells that an edge of any ring touches."""
    edges = zone_edges(zones, cell)
    low, high = F.greatest(F.col("band") * cell, "ey0"), F.least((F.col("band") + 1) * cell, "ey1")
    slope = (F.col("x2") - F.col("x1")) / F.nullif(F.col("y2") - F.col("y1"), F.lit(0.0))

    def at(y: Column, flat: str) -> Column:
        return F.coalesce(F.col("x1") + (y - F.col("y1")) * slope, F.col(flat))

    one, other = at(low, "x1"), at(high, "x2")
    columns = F.sequence(_cell(F.least(one, other) - MARGIN, cell), _cell(F.greatest(one, other) + MARGIN, cell))
    return edges.select(F.explode(columns).alias("cx"), F.col("band").alias("cy")).distinct()


def zone_cells(zones: DataFrame, cell: float = CELL) -> DataFrame:
    """``cx, cy, border, ntacodes`` of every cell that meets a zone.

    ``ntacodes`` holds the zones of a cell without a border, null for the others.
    """
    border = materialize(border_cells(zones, cell))
    parts = zones.select(F.explode("coordinates").alias("rings"))
    outer = F.get("rings", F.lit(0))
    xs, ys = F.transform(outer, lambda v: v[0]), F.transform(outer, lambda v: v[1])
    spans = parts.select(*(F.sequence(_cell(F.array_min(v), cell), _cell(F.array_max(v), cell)).alias(name)
                           for name, v in (("cxs", xs), ("cys", ys))))
    whole = spans.select(F.explode("cxs").alias("cx"), "cys").select("cx", F.explode("cys").alias("cy")).distinct().join(
        border, ["cx", "cy"], "left_anti")
    centres = whole.select("cx", "cy", *(((F.col(c) + 0.5) * cell).alias(v) for c, v in (("cx", "x"), ("cy", "y"))))
    inner = point_zone_matches(centres, zone_edges(zones), ["cx", "cy"]).groupBy("cx", "cy").agg(
        F.collect_set("ntacode").alias("ntacodes"))
    return materialize(inner.select("cx", "cy", F.lit(False).alias("border"), "ntacodes").unionByName(
        border.select("cx", "cy", F.lit(True).alias("border"), F.lit(None).cast("array<string>").alias("ntacodes"))))


def zone_flows(trips: DataFrame, zones: DataFrame, cell: float = CELL) -> DataFrame:
    """``start_ntacode, end_ntacode, trips`` by the coordinates of both ends.

    An end in no zone, or without coordinates, has a null zone. One in several
    zones counts in each of them, in every combination with the other end.
    """
    cells, ends = zone_cells(zones, cell), trips.select("start_lng", "start_lat", "end_lng", "end_lat")
    for end in ("start", "end"):
        named = bounded_broadcast(cells.select(*(F.col(c).alias(f"{end}_{c}") for c in cells.columns)))
        ends = ends.join(named, (_cell(f"{end}_lng", cell) == named[f"{end}_cx"]) & (_cell(f"{end}_lat", cell) == named[f"{end}_cy"]),
                         "left").drop(f"{end}_cx", f"{end}_cy").withColumn(f"{end}_border", F.coalesce(f"{end}_border", F.lit(False)))
    near = F.col("start_border") | F.col("end_border")
    codes = ["start_ntacodes", "end_ntacodes"]
    plain = ends.where(~near).groupBy(*codes).agg(F.count(F.lit(1)).alias("trips"))
    # Trips between the same points are counted first: stations have one point for many trips.
    alike = ends.where(near).groupBy(*ends.columns).agg(F.count(F.lit(1)).alias("trips")).checkpoint()
    points = alike.where("start_border").select(F.col("start_lng").alias("x"), F.col("start_lat").alias("y")).union(
        alike.where("end_border").select("end_lng", "end_lat")).distinct()
    tested = point_zone_matches(points.select("x", "y", F.col("x").alias("lng"), F.col("y").alias("lat")),
                                zone_edges(zones), ["lng", "lat"])
    tested = materialize(tested.groupBy("lng", "lat").agg(F.collect_set("ntacode").alias("found")))
    for end in ("start", "end"):
        place = bounded_broadcast(tested.withColumnsRenamed({"lng": "_lng", "lat": "_lat"}))
        alike = alike.join(place, F.col(f"{end}_border") & (F.col(f"{end}_lng") == F.col("_lng")) & (F.col(f"{end}_lat") == F.col("_lat")),
                           "left").withColumn(f"{end}_ntacodes", F.coalesce("found", f"{end}_ntacodes")).drop("_lng", "_lat", "found")
    flows = plain.unionByName(alike.select(*codes, "trips"))
    return flows.select(F.explode_outer("start_ntacodes").alias("start_ntacode"), "end_ntacodes", "trips").select(
        "start_ntacode", F.explode_outer("end_ntacodes").alias("end_ntacode"), "trips").groupBy(
        "start_ntacode", "end_ntacode").agg(F.sum("trips").alias("trips"))
