"""Planning jobs where SQL alone does not tell: estimates, saved state, files read. Rows are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spokewise.jobs import planning
from spokewise.operators.nearest import nearest_stations, spots_around
from spokewise.operators.ranking import join_trip_zone
from spokewise.jobs.profiles import current_keys
from spokewise.jobs.stations import station_zones
from spokewise.operators.trips import archive_yyyymm
from spokewise.plans.trip_map import TripMap
from spokewise.plans.zone_activity import ActivitySummary
from spokewise.session import run_folder
from spokewise.sources.tables import TableSet


def test_activity_of_any_range_is_close_and_adds_archives(spark, sf01):
    tables = TableSet(spark, sf01)
    zones, rides = station_zones(tables), tables.rides()
    summary = ActivitySummary(spark, run_folder(spark, "test-activity"))
    early = archive_yyyymm(F.col("archive")) < 202202
    summary.add(rides.where(early))
    # Only the archives not yet known are summed up; the others may be gone by then.
    summary.add(rides.where(~early).union(rides.where(early).limit(5)))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in summary.ranges(zones).collect()}
    trips = join_trip_zone(rides, current_keys(tables), zones).where("ntacode is not null").withColumn(
        "month", archive_yyyymm(F.col("archive")).cast("string"))
    for first, last in (("202103", "202103"), ("202112", "202203"), ("202102", "202301")):
        exact = trips.where(F.col("month").between(first, last)).groupBy("ntacode").agg(
            F.count_distinct("start_short_name"), F.count_distinct("ride_id")).collect()
        assert {k[0] for k in found if k[1:] == (first, last)} == {r.ntacode for r in exact}
        for zone, stations, number in exact:
            assert found[zone, first, last] == (pytest.approx(stations, rel=0.05), pytest.approx(number, rel=0.05))


def test_a_map_window_reads_few_files(spark, sf01):
    rides = TableSet(spark, sf01).rides()
    trip_map = TripMap(spark, run_folder(spark, "test-trip-map"))
    trip_map.store(rides)
    assert trip_map.window(-180, -90, 180, 90).count() == rides.count()
    box = -73.99, 40.72, -73.98, 40.73
    files = spark.read.parquet(trip_map.files_path).count()
    assert 0 < len(trip_map.files_in(*box)) < files / 10
    inside = rides.where(F.col("start_lng").between(box[0], box[2]) & F.col("start_lat").between(box[1], box[3]))
    assert trip_map.window(*box).exceptAll(inside).count() == 0 == inside.exceptAll(trip_map.window(*box)).count()
    assert trip_map.window(1, 1, 2, 2).count() == 0
    with pytest.raises(ValueError, match="reversed"):
        trip_map.window(2, 1, 1, 2)


def test_far_and_equal_stations_have_neighbours(spark):
    rows = [(f"same{i:02}", "S", 10.0, 50.0) for i in range(30)]
    rows += [("near", "N", 10.0001, 50.0), ("depot", "D", 0.0, 0.0), ("east", "E", 179.9999, -10.0), ("west", "W", -179.9999, -10.0),
             ("pole", "P", 77.0, 90.0), ("lost", "L", None, 50.0)]
    found = nearest_stations(spark.createDataFrame(rows, "station_id string, short_name string, lon double, lat double"), 3).collect()
    by_id = {}
    for r in sorted(found, key=lambda r: r.position):
        by_id.setdefault(r.station_id, []).append((r.near_station_id, r.distance_m))
    assert len(found) == 35 * 3 and "lost" not in by_id
    assert by_id["same00"] == [("same01", 0), ("same02", 0), ("same03", 0)] and by_id["same07"][0] == ("same00", 0)
    assert by_id["near"][0] == ("same00", pytest.approx(7.147, abs=0.01))
    assert by_id["west"][0] == ("east", pytest.approx(21.9, abs=0.1))
    assert [x for x, _ in by_id["depot"]] == ["same00", "same01", "same02"]


def test_stations_close_together_meet_few_others(spark):
    # 1,600 points some 2 m apart, all within 100 m.
    spots = spark.range(1600).select((F.col("id") % 40 * 2e-5).alias("lon"), (F.floor(F.col("id") / 40) * 2e-5).alias("lat"),
                                     F.array(F.struct(F.col("id").cast("string").alias("station_id"))).alias("held"))
    lon, lat = F.radians("lon"), F.radians("lat")
    placed = spots.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    met = spots_around(placed, 5).groupBy("lon", "lat").agg(F.count_if(F.col("distance_m") < 2.3).alias("beside"), F.count("*").alias("n")).collect()
    assert len(met) == 1600 and sum(r.n for r in met) < 100 * 1600
    assert {r.beside for r in met} == {3, 4, 5}


def test_late_trips_correct_quiet_stretches(spark):
    from spokewise.streaming import jobs as sj
    folder, schema = run_folder(spark, "test-quiet"), "start_station_id string, started_at timestamp_ntz"
    day = datetime(2022, 1, 1, 12)
    keys = spark.createDataFrame([("A",), ("B",)], "short_name string")
    expected = [{("A", day, day + timedelta(days=5)), ("B", None, None)},
                {("A", day, day + timedelta(days=2)), ("A", day + timedelta(days=2), day + timedelta(days=5)),
                 ("A", day + timedelta(days=5), None), ("B", None, None)}]
    for trips, want in zip(([("A", 0), ("A", 5)], [("A", 2), ("A", 2), (None, 9)]), expected):
        spark.createDataFrame([(s, day + timedelta(days=d)) for s, d in trips], schema).coalesce(1).write.mode("append").parquet(
            f"{folder}/landing")
        run = sj.quiet_stations_stream(sj.read_trip_stream(spark, f"{folder}/landing", schema), keys, folder, f"{folder}/checkpoint")
        run.query.awaitTermination()
        assert {tuple(r) for r in run.result().collect()} == want


def test_stored_state_answers_again(spark, sf001):
    folder = run_folder(spark, "test-activity-job")
    first = planning.zone_activity_any_range(spark, sf001, state_dir=folder).collect()
    assert sorted(first) == sorted(planning.zone_activity_any_range(spark, sf001, state_dir=folder).collect())
