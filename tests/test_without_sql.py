"""Jobs with no reference SQL, checked by brute force or by their laws."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from spokewise.jobs import profiles, ranking, stations, trips
from spokewise.sources.tables import TableSet


def test_nest_by_station_holds_the_profile(spark, sf001):
    nested = profiles.nest_by_station(spark, sf001).collect()
    prof = {}
    for r in profiles.hourly_profile(spark, sf001).collect():
        prof.setdefault(r.short_name, []).append((r.short_name, r.start_hour, r.counts))
    assert {r.short_name for r in nested} == set(prof)
    for r in nested:
        assert [tuple(x) for x in r.records] == sorted(prof[r.short_name], key=lambda t: t[1])


def test_zone_scan_parses_coordinates_exactly(spark, odd):
    raw = {}
    for r in TableSet(spark, odd).zones().collect():
        code = {k.lower(): v for k, v in r.properties.items()}["ntacode"]
        coords = json.loads(r.geometry.coordinates)
        raw[code] = (r.geometry.type, [coords] if r.geometry.type == "Polygon" else coords,
                     {k.lower(): v for k, v in r.properties.items()})
    for z in stations.geojson_zone_scan(spark, odd).collect():
        gtype, coords, props = raw[z.ntacode]
        assert z.geometry_type == gtype
        assert [[[list(v) for v in ring] for ring in part] for part in z.coordinates] == coords
        assert z.ntaname == props["ntaname"] and z.boroname == props["boroname"]


def test_enriched_trips_brute_force(spark, odd):
    tables = TableSet(spark, odd)
    keys = {r.short_name for r in stations.station_keys(spark, odd).collect()}
    got = trips.enriched_trips(spark, odd)
    rides = tables.rides().collect()
    assert got.count() == len(rides)
    want = sorted(((r.ride_id, r.start_station_id if r.start_station_id in keys else None,
                    r.end_station_id if r.end_station_id in keys else None,
                    r.started_at.hour, r.started_at.weekday()) for r in rides), key=str)
    rows = sorted(((r.ride_id, r.start_short_name, r.stop_short_name, r.start_hour, r.start_weekday)
                   for r in got.collect()), key=str)
    assert rows == want
    assert got.select("uuid").distinct().count() == 1


def test_sampled_jobs_follow_their_laws(spark, sf01):
    prof = trips.sampled_hourly_profile(spark, sf01, n=3000)
    assert prof.agg(F.sum("counts")).first()[0] <= 3000
    assert prof.groupBy("short_name").count().agg(F.max("count")).first()[0] <= 24
    ranks = trips.sampled_zone_ranking(spark, sf01, n=3000).collect()
    full = {(r.short_name, r.ntacode) for r in ranking.join_zone_size(spark, sf01).collect()}
    for r in ranks:
        assert (r.short_name, r.ntacode) in full
        assert 1 <= r.station_rank <= r.stations_count
