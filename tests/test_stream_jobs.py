"""The stream jobs end with the batch results."""

from __future__ import annotations

import csv
import io
import zipfile

from spokewise.jobs import profiles, ranking, streams
from spokewise.session import run_folder
from spokewise.sources.tables import TableSet


def same(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def test_stream_counts_equal_batch(spark, sf001):
    assert same(streams.stream_hourly_series(spark, sf001),
                profiles.hourly_series(spark, sf001).where("counts > 0"))
    assert same(streams.stream_hourly_profile(spark, sf001), profiles.hourly_profile(spark, sf001))
    assert same(streams.stream_rank_stations(spark, sf001), ranking.join_zone_size(spark, sf001))
    assert same(streams.stream_trips_per_zone_station(spark, sf001),
                ranking.trips_per_zone_station(spark, sf001))


def test_stream_ingest_keeps_latest_readable_versions(spark, sf001):
    got = sorted((r.archive, r.ride_id) for r in streams.stream_ingest_archives(spark, sf001).collect())
    latest = {}
    for a in TableSet(spark, sf001).trip_archives().collect():
        try:
            zf = zipfile.ZipFile(io.BytesIO(a.content))
        except zipfile.BadZipFile:
            continue
        if a.path not in latest or a.modification_time > latest[a.path][0]:
            latest[a.path] = (a.modification_time, zf)
    want = []
    for path, (_, zf) in latest.items():
        for info in zf.infolist():
            if "/" in info.filename or not info.filename.endswith(".csv"):
                continue
            rows = list(csv.reader(io.StringIO(zf.read(info).decode("utf-8"), newline="")))
            if "started_at" not in rows[0]:
                continue
            for r in rows[1:]:
                if r == rows[0] or not r:
                    continue
                rec = dict(zip(rows[0], r))
                if rec["started_at"] and rec["ended_at"]:
                    want.append((path, rec["ride_id"]))
    assert got == sorted(want)


def test_restart_reads_new_files_only(spark, sf001):
    rides = TableSet(spark, sf001).rides()
    folder = run_folder(spark, "test-stream-table")
    for name in ("station_feed", "zones"):
        TableSet(spark, sf001).table(name).write.parquet(f"{folder}/{name}.parquet")
    early = rides.where("started_at < '2022-03-01'")
    early.write.parquet(f"{folder}/rides.parquet")
    before = streams.stream_hourly_series(spark, folder, state_dir=f"{folder}/state").collect()
    rides.where("not started_at < '2022-03-01'").write.mode("append").parquet(f"{folder}/rides.parquet")
    after = streams.stream_hourly_series(spark, folder, state_dir=f"{folder}/state", files_per_batch=2)
    assert same(after, profiles.hourly_series(spark, sf001).where("counts > 0"))
    assert 0 < len(before) < after.count()
