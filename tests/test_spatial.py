from __future__ import annotations

import json
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from spokewise.jobs import stations as jobs
from spokewise.operators import ranking as rk
from spokewise.operators import spatial as sp
from spokewise.sources import zones as zn
from spokewise.sources.tables import TableSet

from conftest import assert_same_rows

# Made-up zones for the test: ZA has a hole, ZB has two parts and shares an
# edge with ZA, ZC is a triangle.
HAND_ZONES = [
    ("ZA", "Alder", "West", "Polygon",
     [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [1, 2], [2, 2], [2, 1], [1, 1]]]),
    ("ZB", "Birch", "East", "MultiPolygon",
     [[[[4, 0], [8, 0], [8, 4], [4, 4], [4, 0]]], [[[10, 0], [12, 0], [12, 2], [10, 2], [10, 0]]]]),
    ("ZC", "Cedar", "West", "Polygon", [[[0, 6], [4, 6], [0, 10], [0, 6]]]),
]
HAND_STATIONS = [
    ("s1", "100.10", 3.0, 3.0, ["ZA"]), ("s2", "100.20", 0.5, 1.0, ["ZA"]),
    ("s3", "100.30", 3.0, 0.5, ["ZA"]), ("s4", "100.40", 0.5, 0.5, ["ZA"]),
    ("s5", "200.00", 4.0, 2.0, ["ZA", "ZB"]), ("s6", "200.10", 11.0, 1.0, ["ZB"]),
    ("s7", "JC001", 1.5, 1.5, []), ("s8", "300.00", 3.0, 9.0, []),
    ("s9", "400.00", 2.0, 8.0, ["ZC"]),   # on the slanted edge of ZC
    ("s10", "400.10", 0.0, 10.0, ["ZC"]),  # on a vertex
    ("s11", "400.20", None, None, []),    # no coordinates
]


def hand_features(spark, clockwise=False):
    rows = []
    for code, name, boro, gtype, coords in HAND_ZONES:
        if clockwise:
            coords = ([[list(reversed(r)) for r in coords]] if gtype == "Polygon"
                      else [[list(reversed(r)) for r in p] for p in coords])
            coords = coords[0] if gtype == "Polygon" else coords
        rows.append(("Feature", {"NTACode": code, "NTAName": name, "BoroName": boro},
                     (gtype, json.dumps(coords))))
    return spark.createDataFrame(rows, zn.FEATURE_SCHEMA)


def hand_stations(spark):
    rows = [(sid, sn, f"name {sid}", x, y) for sid, sn, x, y, _ in HAND_STATIONS]
    return spark.createDataFrame(rows, "station_id string, short_name string, name string, "
                                       "lon double, lat double")


@pytest.mark.parametrize("band", [2.0 ** -8, 0.5, 4.0])
@pytest.mark.parametrize("clockwise", [False, True])
def test_hand_fixture(spark, band, clockwise):
    zones = zn.geojson_zone_scan(hand_features(spark, clockwise))
    got = sp.spatial_join(hand_stations(spark), zones, band=band)
    found = {}
    for r in got.collect():
        found.setdefault(r.station_id, set())
        if r.ntacode:
            found[r.station_id].add(r.ntacode)
    assert found == {sid: set(z) for sid, _, _, _, z in HAND_STATIONS}
    assert got.count() == sum(max(1, len(z)) for *_, z in HAND_STATIONS)


def _pip_exact(x, y, parts):
    """Brute force over every ring of every part, in exact fractions."""
    X, Y = Fraction(repr(x)), Fraction(repr(y))
    for rings in parts:
        crossings, on = 0, False
        for ring in rings:
            pts = [(Fraction(repr(a)), Fraction(repr(b))) for a, b in ring]
            for (x1, y1), (x2, y2) in zip(pts, pts[1:] + pts[:1]):
                cross = (x2 - x1) * (Y - y1) - (X - x1) * (y2 - y1)
                if cross == 0 and min(x1, x2) <= X <= max(x1, x2) and min(y1, y2) <= Y <= max(y1, y2):
                    on = True
                if (y1 > Y) != (y2 > Y) and (cross > 0) == (y2 > y1):
                    crossings += 1
        if on or crossings % 2 == 1:
            return True
    return False


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_spatial_join_matches_brute_force(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    tables = TableSet(spark, tables_dir)
    zones = zn.geojson_zone_scan(tables.zones()).select("ntacode", "coordinates").collect()
    got = jobs.spatial_join(spark, tables_dir)
    stations = jobs.station_feed_scan(spark, tables_dir).collect()
    want = []
    for s in stations:
        hits = []
        if s.lon is not None and s.lat is not None:
            hits = sorted({z.ntacode for z in zones if _pip_exact(s.lon, s.lat, z.coordinates)})
        want += [(s.station_id, code) for code in hits] or [(s.station_id, None)]
    assert_same_rows(got.select("station_id", "ntacode"), want)


def test_zone_scan_keeps_values(spark, sf001):
    z = jobs.geojson_zone_scan(spark, sf001)
    raw = TableSet(spark, sf001).zones()
    assert z.count() == raw.count()
    assert z.where(F.col("ntacode").isNull()).count() == 0
    n_parts = z.select(F.sum(F.size("coordinates"))).first()[0]
    assert n_parts >= z.count()


def test_zone_counts_and_edges(spark, sf001):
    sz = jobs.spatial_join(spark, sf001)
    sizes = {r.ntacode: r.stations_count for r in rk.stations_per_zone(sz).collect()}
    brute = {}
    for r in sz.where("ntacode is not null").collect():
        brute.setdefault(r.ntacode, set()).add(r.station_id)
    assert sizes == {k: len(v) for k, v in brute.items()}
    edges = rk.edge_stations(sz).collect()
    for e in edges:
        assert e.zones == len(e.ntacodes) >= 2 and e.ntacodes == sorted(e.ntacodes)
    unz = {r.station_id for r in rk.unzoned_stations(sz).collect()}
    zoned = {r.station_id for r in sz.where("ntacode is not null").collect()}
    assert not unz & zoned


def test_zone_reader_accepts_feature_collections(spark, tmp_path):
    # Made-up zones for the test, written as one FeatureCollection document.
    features = [{"type": "Feature", "properties": {"NTACode": code, "NTAName": name, "BoroName": boro},
                 "geometry": {"type": gtype, "coordinates": coords}}
                for code, name, boro, gtype, coords in HAND_ZONES]
    doc = {"type": "FeatureCollection", "features": features}
    one_line = tmp_path / "one.geojson"
    one_line.write_text(json.dumps(doc))
    pretty = tmp_path / "pretty"
    pretty.mkdir()
    (pretty / "zones.geojson").write_text(json.dumps(doc, indent=2))
    want = zn.geojson_zone_scan(hand_features(spark)).collect()
    for got in (zn.read_zones(spark, str(one_line)), zn.read_zones(spark, str(pretty), multi_line=True)):
        assert_same_rows(got, want)
