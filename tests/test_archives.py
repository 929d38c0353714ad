from __future__ import annotations

import csv
import io
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spokewise.jobs import archives as jobs
from spokewise.jobs import batch
from spokewise.jobs import stations as station_jobs
from spokewise.plans import ingest
from spokewise.session import run_folder
from spokewise.sources import archives as ar
from spokewise.sources import trip_csv as tc
from spokewise.sources.tables import TableSet


def brute_force_lines(content):
    """Data lines per top-level CSV member, by the standard library alone."""
    out = {}
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    for info in zf.infolist():
        if "/" in info.filename or not info.filename.endswith(".csv"):
            continue
        rows = list(csv.reader(io.StringIO(zf.read(info).decode("utf-8"), newline="")))
        out[info.filename] = [dict(zip(rows[0], r)) for r in rows[1:] if r and r != rows[0]]
    return out


@pytest.fixture(scope="module")
def archive_rows(spark, odd):
    return TableSet(spark, odd).trip_archives().collect()


def test_zip_scan_matches_brute_force(spark, odd, archive_rows):
    got = jobs.zip_trip_scan(spark, odd)
    counts = {(r.path, r.modification_time, r.member): r["count"]
              for r in got.groupBy("path", "modification_time", "member").count().collect()}
    want = {}
    bad = set()
    for a in archive_rows:
        lines = brute_force_lines(a.content)
        if lines is None:
            bad.add((a.path, a.modification_time))
            continue
        for member, rows in lines.items():
            want[(a.path, a.modification_time, member)] = len(rows)
    assert counts == want
    problems = {(r.path, r.modification_time) for r in jobs.unreadable_archives(spark, odd).collect()}
    assert problems == bad and bad
    # Fields keep the text as written; empty fields are null.
    sample = got.where(F.map_contains_key("fields", "start_station_id")).first()
    assert all(v is None or v != "" for v in sample.fields.values())


def test_reader_runs_on_made_up_archives(spark):
    # Made-up archives for the test: one good, one broken, one with junk members.
    good = io.BytesIO()
    with zipfile.ZipFile(good, "w") as zf:
        zf.writestr("m.csv", "ride_id,started_at,ended_at\nA,2022-01-01 10:00:00,\n"
                             "ride_id,started_at,ended_at\n\"B,x\",2022-01-01 11:00:00.5,"
                             "2022-01-01 11:10:00\n")
        zf.writestr("__MACOSX/._m.csv", "junk")
        zf.writestr("README.txt", "readme")
    rows = [("g.zip", "2022-02-01 00:00:00", good.getvalue()),
            ("b.zip", "2022-02-01 00:00:00", b"PK\x03\x04broken")]
    df = spark.createDataFrame(rows, "path string, modification_time string, content binary")
    raw = ar.zip_trip_scan(df).collect()
    data = sorted((r.row_number, r.fields["ride_id"], r.fields["ended_at"]) for r in raw if r.problem is None)
    assert data == [(1, "A", None), (2, "B,x", "2022-01-01 11:10:00")]
    assert [r.path for r in raw if r.problem] == ["b.zip"]


def test_incremental_listing_and_rerun(spark, odd):
    tables = TableSet(spark, odd)
    folder = run_folder(spark, "test-ingest")
    first = ingest.land_archives(tables.trip_archives(), tables.load_log(), folder)
    landed = first.landed.count()
    pending = {r.path for r in jobs.incremental_ingest(spark, odd).collect()}
    statuses = {r.archive: r.status for r in first.log_rows.collect()}
    assert set(statuses) == pending
    assert "failed" in statuses.values() and "committed" in statuses.values()
    # Lines with an empty or unparseable time are quarantined, not landed.
    all_current = (ar.records(ar.zip_trip_scan(tables.trip_archives()))
                   .where(tc.is_current_layout(F.col("fields"))))
    assert landed > 0
    assert ingest.LandingFolder(spark, folder).trips().where("started_at is null or ended_at is null").count() == 0
    assert all_current.count() >= landed
    # A second run lands nothing new; only the unreadable archive is tried again.
    failed = {a for a, s in statuses.items() if s == "failed"}
    second = ingest.land_archives(tables.trip_archives(), tables.load_log(), folder)
    assert {r.archive: r.status for r in second.log_rows.collect()} == {a: "failed" for a in failed}
    assert second.landed.count() == 0
    assert ingest.LandingFolder(spark, folder).trips().count() == landed
    log = tables.load_log().unionByName(ingest.LandingFolder(spark, folder).load_log(),
                                        allowMissingColumns=True)
    assert {r.path for r in ingest.pending_archives(tables.trip_archives(), log).collect()} == failed


def test_reupload_replaces_rows(spark):
    def archive(rows):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            body = "ride_id,started_at,ended_at\n" + "".join(
                f"{r},2022-01-01 10:00:00,2022-01-01 10:05:00\n" for r in rows)
            zf.writestr("x.csv", body)
        return buf.getvalue()
    # Made-up uploads for the test: the same path twice, the later one corrected.
    schema = "path string, modification_time timestamp_ntz, length bigint, content binary"
    v1 = (("202201-tripdata-001.csv.zip", datetime(2022, 2, 1), 1, archive(["a", "b"])),)
    v2 = (("202201-tripdata-001.csv.zip", datetime(2022, 3, 1), 1, archive(["a", "b", "c"])),)
    empty_log = spark.createDataFrame([], ingest.LOG_SCHEMA)
    folder = run_folder(spark, "test-reupload")
    ingest.land_archives(spark.createDataFrame(v1, schema), empty_log, folder)
    ingest.land_archives(spark.createDataFrame(v1 + v2, schema), empty_log, folder)
    ids = sorted(r.ride_id for r in ingest.LandingFolder(spark, folder).trips().collect())
    assert ids == ["a", "b", "c"]


LAYOUT = "ride_id,started_at,ended_at,start_station_id"
UPLOADS = "path string, modification_time timestamp_ntz, length bigint, content binary"


def upload(name, month, *lines, header=LAYOUT):
    """A made-up upload for the tests; without lines it is no ZIP file."""
    content = io.BytesIO()
    if lines:
        with zipfile.ZipFile(content, "w") as archive:
            archive.writestr("x.csv", "\n".join([header, *lines]))
    return name, datetime(2022, month, 1), 1, content.getvalue() or b"damaged"


def test_reupload_without_rows_of_a_kind_replaces_them(spark):
    good, bad = "a,2022-01-01 10:00:00,2022-01-01 10:05:00,S", "b,,2022-01-01 10:05:00,S"
    old = upload("202201-x.zip", 4, "1,2020-01-01 10:00:00", header="bikeid,starttime")
    log, folder = spark.createDataFrame([], ingest.LOG_SCHEMA), run_folder(spark, "test-replace")
    store, seen = ingest.LandingFolder(spark, folder), []
    for row in (upload("202201-x.zip", 1, good, bad), upload("202201-x.zip", 2, bad), upload("202201-x.zip", 3, good), old):
        ingest.land_archives(spark.createDataFrame([row], UPLOADS), log, folder)
        seen.append((store.trips().count(), store.quarantine().count(), store.legacy_trips().count()))
    assert seen == [(1, 1, 0), (0, 1, 0), (1, 0, 0), (0, 0, 1)]
    # An upload older than what is loaded changes nothing.
    again = ingest.land_archives(spark.createDataFrame([upload("202201-x.zip", 1, good)], UPLOADS), log, folder)
    assert again.landed.count() == 0 and store.legacy_trips().count() == 1


def test_damaged_upload_gives_way_to_the_latest_readable_one(spark):
    rows = [upload("x.zip", month, f"{month},2022-01-01 10:00:00,2022-01-01 10:05:00,S") for month in (1, 2)]
    uploads = spark.createDataFrame([*rows, upload("x.zip", 3), upload("y.zip", 1)], UPLOADS)
    log, found = spark.createDataFrame([], ingest.LOG_SCHEMA), []
    for latest_readable in (True, False):
        result = ingest.land_archives(uploads, log, run_folder(spark, "test-fallback"), latest_readable=latest_readable)
        found.append(([r.ride_id for r in result.landed.collect()],
                      sorted((r.archive, r.version.month, r.status) for r in result.log_rows.collect())))
    failed = [("x.zip", 3, "failed"), ("y.zip", 1, "failed")]
    assert found == [(["2"], [("x.zip", 2, "committed"), *failed]), ([], failed)]


def test_from_archives_to_reports(spark, odd):
    # Made-up trips from a station of the feed: at 10, 10 and 12 o'clock.
    tables, folder = TableSet(spark, odd), run_folder(spark, "test-archives-to-reports")
    station = station_jobs.station_keys(spark, odd).orderBy("short_name").first()[0]
    trips = [f"{n},2022-01-01 {hour}:00:00,2022-01-01 {hour}:05:00,{station}" for n, hour in enumerate((10, 10, 12))]
    for name in ("station_feed", "zones"):
        tables.table(name).write.parquet(f"{folder}/{name}.parquet")

    def run(*uploads, **options):
        spark.createDataFrame(uploads, UPLOADS).write.mode("overwrite").parquet(f"{folder}/trip_archives.parquet")
        rows = batch.archives_to_reports(spark, folder, state_dir=f"{folder}/state", **options).collect()
        assert {r.short_name for r in rows} <= {station}
        return sorted((r.start_hour, r.counts) for r in rows)

    first, second = upload("202201-x.zip", 2, *trips[:2]), upload("XX-202202-x.zip", 2, trips[2])
    assert run(first) == [(10, 2)]
    assert run(first, second, upload("broken.zip", 2)) == [(10, 2), (11, 0), (12, 1)]
    assert run(first, second) == [(10, 2), (11, 0), (12, 1)]
    assert run(first, second, system="XX") == [(12, 1)]
    assert run(first, second, last="2022-01") == [(10, 2)]
    with pytest.raises(ValueError):
        run(first, first="2022-02", last="2022-01")


def test_csv_scan_matches_brute_force(spark, odd, archive_rows):
    got = jobs.csv_trip_scan(spark, odd)
    latest = {}
    for a in archive_rows:
        if a.path not in latest or a.modification_time > latest[a.path].modification_time:
            latest[a.path] = a
    want = []
    for a in latest.values():
        lines = brute_force_lines(a.content) or {}
        for member, rows in lines.items():
            if rows and "started_at" in rows[0]:
                want += [(member, r["ride_id"] or None, r["start_station_id"] or None) for r in rows]
    rows = [(r.file, r.ride_id, r.start_station_id) for r in got.collect()]
    assert sorted(rows, key=str) == sorted(want, key=str)


def test_csv_scan_without_files_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        tc.read_trip_csv(spark, str(tmp_path / "none-*.csv"))
