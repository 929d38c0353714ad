"""Point-in-polygon join of stations to zones.

Spark has no spatial index, and a plain theta join would pair every station
with every zone. Instead each zone polygon is exploded into its edges, and
every edge is filed under the horizontal bands of height ``band`` that its
y-range touches. A point meets only the edges of its own band: an equi-join on
the band, filtered by the part's bounding box and the edge's y-range. On those
rows two exact tests run as plain column arithmetic, in decimals so that a
point on a slanted edge is judged without rounding:

* on the boundary: zero cross product and inside the edge's box;
* crossing: a ray from the point towards +x crosses the edge, by the
  half-open rule ``(y1 > y) != (y2 > y)`` and the sign of the cross product.

A point is inside a ring when its crossings with the ring are odd, whatever the
ring's direction. It intersects a part when it is on a boundary, or inside the outer
ring and no hole. A point in no part gets one row with null zone columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.joins import bounded_broadcast, materialize

DEFAULT_BAND = 2.0 ** -8  # degrees; a power of two keeps floor(lat / band) exact
# Keeps every digit of the cross product for coordinates of up to 14 decimals.
EXACT = "decimal(17,14)"
ZONE_ATTRS = ["ntacode", "ntaname", "boroname"]
STATION_ATTRS = ["station_id", "short_name", "name", "lon", "lat"]


def zone_edges(zones: DataFrame, band: float = DEFAULT_BAND) -> DataFrame:
    """One row per non-degenerate ring edge and band it touches.

    ``zones`` has ``ntacode`` and MultiPolygon ``coordinates``.
    """
    parts = zones.select("ntacode", F.posexplode("coordinates").alias("part", "rings"))
    xs = F.transform(F.flatten("rings"), lambda v: v[0])
    ys = F.transform(F.flatten("rings"), lambda v: v[1])
    parts = parts.select("ntacode", "part", "rings",
                         F.array_min(xs).alias("px0"), F.array_max(xs).alias("px1"),
                         F.array_min(ys).alias("py0"), F.array_max(ys).alias("py1"))
    rings = parts.select("ntacode", "part", "px0", "px1", "py0", "py1",
                         F.posexplode("rings").alias("ring_no", "ring"))
    verts = rings.select("*", F.posexplode("ring").alias("i", "v"))
    nxt = F.col("ring")[(F.col("i") + 1) % F.size("ring")]
    edges = verts.select("ntacode", "part", "ring_no", "px0", "px1", "py0", "py1",
                         F.col("v")[0].alias("x1"), F.col("v")[1].alias("y1"),
                         nxt[0].alias("x2"), nxt[1].alias("y2"))
    edges = edges.where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))
    lo, hi = F.least("y1", "y2"), F.greatest("y1", "y2")
    bands = F.sequence(F.floor(lo / band), F.floor(hi / band))
    return edges.select("*", lo.alias("ey0"), hi.alias("ey1"),
                        F.greatest("x1", "x2").alias("ex1"),
                        F.explode(bands).alias("band"))


def point_zone_matches(points: DataFrame, edges: DataFrame, key: list[str],
                       band: float = DEFAULT_BAND) -> DataFrame:
    """Distinct ``key + [ntacode]`` for points (``x``, ``y``) inside or on a part."""
    pts = (points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
           .select(*key, "x", "y", F.floor(F.col("y") / band).alias("band")))
    e = bounded_broadcast(edges)
    cond = ((pts["band"] == e["band"])
            & pts["x"].between(e["px0"], e["px1"]) & pts["y"].between(e["py0"], e["py1"])
            & pts["y"].between(e["ey0"], e["ey1"]) & (pts["x"] <= e["ex1"]))
    cand = pts.join(e, cond, "inner")
    x, y = F.col("x").cast(EXACT), F.col("y").cast(EXACT)
    x1, y1 = F.col("x1").cast(EXACT), F.col("y1").cast(EXACT)
    x2, y2 = F.col("x2").cast(EXACT), F.col("y2").cast(EXACT)
    cross = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
    on_edge = ((cross == 0)
               & (x >= F.least(x1, x2)) & (x <= F.greatest(x1, x2))
               & (y >= F.least(y1, y2)) & (y <= F.greatest(y1, y2)))
    crosses = ((y1 > y) != (y2 > y)) & ((cross > 0) == (y2 > y1))
    per_ring = (cand.groupBy(*key, "ntacode", "part", "ring_no")
                .agg(F.max(on_edge).alias("on"), (F.sum(crosses.cast("int")) % 2 == 1).alias("within")))
    outer = F.col("ring_no") == 0
    per_part = (per_ring.groupBy(*key, "ntacode", "part")
                .agg(F.max("on").alias("on"), F.max(F.col("within") & outer).alias("in_outer"),
                     F.max(F.col("within") & ~outer).alias("in_hole")))
    inside = F.col("on") | (F.col("in_outer") & ~F.col("in_hole"))
    return per_part.where(inside).select(*key, "ntacode").distinct()


def spatial_join(stations: DataFrame, zones: DataFrame, band: float = DEFAULT_BAND) -> DataFrame:
    """Every station with each zone its point intersects.

    ``stations`` has ``station_id, short_name, name, lon, lat``; ``zones`` has
    ``ntacode, ntaname, boroname, coordinates``. One row per station and
    zone, so a station on a shared edge or corner has several; a station in
    no zone keeps one row with null zone columns.
    """
    st = stations.select(*STATION_ATTRS).distinct()
    points = st.select(*STATION_ATTRS, F.col("lon").alias("x"), F.col("lat").alias("y"))
    # Zone edges are cheap to derive from the zone table (bounded by zone
    # vertices, not by stations or trips), so they are recomputed rather than
    # written out; the join's own result is kept once for its many readers.
    matches = point_zone_matches(points, zone_edges(zones, band), STATION_ATTRS, band)
    names = bounded_broadcast(zones.select(*ZONE_ATTRS).distinct())
    located = matches.join(names, "ntacode", "inner").select(
        *[F.col(c).alias(f"_m_{c}") for c in STATION_ATTRS], *ZONE_ATTRS)
    # Null-safe key equality: a station without coordinates still keeps its row.
    cond = [st[c].eqNullSafe(located[f"_m_{c}"]) for c in STATION_ATTRS]
    joined = st.join(located, cond, "left")
    out = joined.select("station_id", "short_name", "name", "boroname", "ntaname",
                        "ntacode", "lon", "lat")
    return materialize(out)
