"""Wide, quoted and damaged inputs, and systems other than the usual ones. All made up for these tests."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

from pyspark.sql import functions as F

from spokewise.operators import trips as tr
from spokewise.plans.incremental import archive_month
from spokewise.sources import archives, trip_csv


def zipped(body: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as file:
        file.writestr("202201-tripdata.csv", body)
    return out.getvalue()


def test_wide_csv_with_line_breaks_and_spaces_in_its_name(spark, tmp_path):
    extra = ",".join(f"x{i}" for i in range(90))
    (tmp_path / "a b+c.csv").write_text(
        f"ride_id,{extra},started_at,start_station_name\n"
        f'r1,{"," * 89},2022-01-01 10:00:00,"Two\nlines, one name"\n')
    row = trip_csv.read_trip_csv(spark, str(tmp_path / "a b+c.csv")).collect()
    assert [(r.ride_id, r.started_at, r.start_station_name, r.file) for r in row] == [
        ("r1", datetime(2022, 1, 1, 10), "Two\nlines, one name", "a b+c.csv")]


def test_damaged_archives_fail_alone(spark):
    body = "ride_id,started_at\n" + "".join(f"r{i},2022-01-01 10:00:00\n" for i in range(300))
    good, long_field = zipped(body), zipped("ride_id,started_at\n" + "r" * 200_000 + ",2022-01-01 10:00:00\n")
    start = good.index(b".csv") + 4
    deflate = good[:start] + b"\xff" * 40 + good[start + 40:]
    checksum = good.replace(good[14:18], b"\0\0\0\0")
    rows = [(name, datetime(2022, 2, 1), len(data), data) for name, data in
            [("good", good), ("long", long_field), ("deflate", deflate), ("checksum", checksum)]]
    table = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    found = {r.path: (r.n, r.bad) for r in archives.zip_trip_scan(table).groupBy("path").agg(
        F.count("fields").alias("n"), F.count("problem").alias("bad")).collect()}
    assert found == {"good": (300, 0), "long": (1, 0), "deflate": (0, 1), "checksum": (0, 1)}


def test_any_system_and_archives_without_a_month(spark):
    table = spark.createDataFrame([("202201-tripdata-1.csv.zip",), ("XX-202201-tripdata-1.csv.zip",), ("upload.zip",)], "archive string")
    assert [r.archive for r in tr.month_range_scan(table, "2022-01", "2022-01", "XX").collect()] == ["XX-202201-tripdata-1.csv.zip"]
    assert sorted(r[0] for r in table.select(archive_month()).collect()) == [0, 202201, 202201]
