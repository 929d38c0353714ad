"""Nothing is lost when archives, snapshots or stations arrive late or look unusual. All rows are made up."""

from __future__ import annotations

import io
import zipfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from spokewise.operators import spatial as sp
from spokewise.operators import trips as tr
from spokewise.plans import station_history as sh
from spokewise.plans.incremental import HourlyProfileState
from spokewise.session import run_folder
from spokewise.sources import archives as ar
from spokewise.streaming import jobs as sj

TRIPS = "start_station_id string, started_at timestamp_ntz, archive string"


@pytest.mark.parametrize(("name", "system", "month"), [
    ("202201-tripdata-001.csv.zip", "main", date(2022, 1, 1)), ("RV-202201-x.zip", "RV", date(2022, 1, 1)),
    ("SF2-202201-x.zip", "SF2", date(2022, 1, 1)), ("north-bay-202112-x.zip", "north-bay", date(2021, 12, 1)),
    ("harbour_202106.zip", "harbour", date(2021, 6, 1)), ("202213-x.zip", "main", None), ("20220105-x.zip", "main", None),
    ("summer.zip", "main", None), ("2019-202201-x.zip", "2019", date(2022, 1, 1)), (None, "main", None)])
def test_archive_names(spark, name, system, month):
    row = spark.createDataFrame([(name,)], "archive string").select(
        tr.archive_system(F.col("archive")), tr.archive_month(F.col("archive")), tr.archive_yyyymm(F.col("archive"))).first()
    assert tuple(row) == (system, month, month and month.year * 100 + month.month)


def test_months_of_any_system(spark):
    rows = spark.createDataFrame([("north-bay-202201-a",), ("north-bay-202203-a",), ("202201-a",), ("202213-a",)], "archive string")
    assert [r.archive for r in tr.month_range_scan(rows, system="north-bay").collect()] == ["north-bay-202201-a"]
    assert [r.archive for r in tr.select_archives(rows, "archive", "2022-01", "2022-02", "main").collect()] == ["202201-a"]


def test_a_later_archive_of_a_merged_month_counts(spark):
    state = HourlyProfileState(spark, run_folder(spark, "test-late-archive"))
    first = [("A", datetime(2022, 1, 5, 8), "202201-a.zip")]
    later = [("A", datetime(2022, 1, 6, 8), "RV-202201-b.zip"), ("A", datetime(2022, 1, 6, 8), "week 1/ä=%.zip")]
    keys = spark.createDataFrame([("A",)], "short_name string")
    for rows in (first, first + later, first + later):
        state.merge(spark.createDataFrame(rows, TRIPS))
    counts = {r.start_hour: r.counts for r in state.profile(keys).collect()}
    assert counts[8] == 3 and sum(counts.values()) == 3 and len(counts) == 24


def feed(spark, *snapshots):
    station = "station_id string, short_name string, name string, lon double, lat double, capacity int"
    rows = [(time, ([(s, s, s, 0.0, 0.0, 1) for s in stations],)) for time, stations in snapshots]
    return spark.createDataFrame(rows, f"last_updated long, data struct<stations: array<struct<{station}>>>".replace(
        station, station.replace(" string", ": string").replace(" double", ": double").replace(" int", ": int")))


def test_snapshots_without_stations_count(spark):
    early, late = feed(spark, (1, ["a"]), (2, []), (3, ["a", "b"])), feed(spark, (4, []))
    whole = early.union(late)
    history = sh.station_history(sh.snapshot_members(whole), sh.snapshot_times(whole))
    assert sorted((r.station_id, r.valid_from, r.valid_to) for r in history.collect()) == [
        ("a", 1, 2), ("a", 3, 4), ("b", 3, 4)]
    for table in (sh.merge_snapshots(whole), sh.merge_snapshots(late, sh.merge_snapshots(early))):
        assert [r.active for r in table.collect()] == [False, False]
    again = sh.merge_snapshots(early, sh.merge_snapshots(whole), newest=4)
    assert [r.active for r in again.collect()] == [False, False]


def zipped(text):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        file.writestr("trips.csv", text)
    return bytearray(data.getvalue())


def test_short_lines_and_alike_paths(spark):
    rows = [("x/y.zip", datetime(2022, 1, 1), zipped("a,b,c\n1\n1,2,3,4\n")), ("x_y.zip", datetime(2022, 1, 1), zipped("a\n9\n"))]
    uploads = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, content binary")
    lines = ar.records(ar.zip_trip_scan(uploads)).where("path = 'x/y.zip'").orderBy("row_number").collect()
    assert [r.fields for r in lines] == [{"a": "1", "b": None, "c": None}, {"a": "1", "b": "2", "c": "3"}]
    files = ar.extract_csv_members(uploads, run_folder(spark, "test-alike-paths")).collect()
    assert len({r.file for r in files}) == 2
    assert spark.read.text([r.file for r in files]).count() == 5


def test_a_point_in_two_holes_is_outside(spark):
    def square(low, high):
        return [[low, low], [high, low], [high, high], [low, high], [low, low]]

    zones = spark.createDataFrame([("Z", [[square(0.0, 9.0), square(1.0, 5.0), square(3.0, 7.0)]])],
                                  "ntacode string, coordinates array<array<array<array<double>>>>")
    points = spark.createDataFrame([(0, 4.0, 4.0), (1, 2.0, 2.0), (2, 8.0, 8.0), (3, 5.0, 4.5), (4, 9.5, 1.0)], "id int, x double, y double")
    found = sp.point_zone_matches(points, sp.zone_edges(zones), ["id"])
    assert sorted(r.id for r in found.collect()) == [2, 3]


def test_a_station_that_opens_between_runs_brings_its_trips(spark):
    folder = run_folder(spark, "test-new-station")
    schema = "ride_id string, started_at timestamp_ntz, start_station_id string"
    zones = spark.createDataFrame([("1", "B", "Z", "z", "b")], "station_id string, short_name string, ntacode string, ntaname string, boroname string")
    totals = []
    for day, known in ((1, ["A"]), (2, ["A", "B"])):
        spark.createDataFrame([(f"{s}{day}", datetime(2022, 1, day, 9), s) for s in "AB"], schema).coalesce(1).write.mode(
            "append").parquet(f"{folder}/landing")
        keys = spark.createDataFrame([(s,) for s in known], "short_name string")
        found = {}
        for name, start in (("series", sj.hourly_series_stream), ("profile", sj.hourly_profile_stream)):
            run = start(sj.read_trip_stream(spark, f"{folder}/landing", schema), keys, f"{folder}/{name}", f"{folder}/{name}-checkpoint")
            run.query.awaitTermination()
            found[name] = {r.short_name: r.n for r in run.result().groupBy("short_name").agg(F.sum("counts").alias("n")).collect()}
        run = sj.station_counts_stream(sj.read_trip_stream(spark, f"{folder}/landing", schema), keys, zones, f"{folder}/zones",
                                       f"{folder}/zones-checkpoint", ranked=False)
        run.query.awaitTermination()
        found["zones"] = {r.short_name: r.trips for r in run.result().collect()}
        totals.append(found)
    assert totals == [{"series": {"A": 1}, "profile": {"A": 1}, "zones": {}},
                      {"series": {"A": 2, "B": 2}, "profile": {"A": 2, "B": 2}, "zones": {"B": 2}}]
