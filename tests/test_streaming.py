"""Streams survive a restart without losing or double counting trips."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from spokewise.operators import timeseries as ts
from spokewise.session import run_folder
from spokewise.streaming import jobs as sj
from spokewise.streaming.tables import UpsertTable

SCHEMA = "ride_id string, started_at timestamp_ntz, start_station_id string"


def write_file(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def made_up_trips(first, n, station):
    # Made-up trips for the test, one every 20 minutes.
    return [(f"{station}-{first + i}", datetime(2022, 1, 1 + (first + i) // 72,
                                                ((first + i) // 3) % 24, 20 * ((first + i) % 3)),
             station) for i in range(n)]


def test_restart_neither_loses_nor_double_counts(spark):
    folder = run_folder(spark, "test-stream-restart")
    landing = f"{folder}/landing"
    keys = spark.createDataFrame([("A",), ("B",)], "short_name string")
    write_file(spark, landing, made_up_trips(0, 30, "A"))
    write_file(spark, landing, made_up_trips(0, 10, "B") + [("x", datetime(2022, 1, 1), None)])

    def run():
        stream = sj.read_trip_stream(spark, landing, SCHEMA, files_per_trigger=1)
        r = sj.hourly_series_stream(stream, keys, f"{folder}/out", f"{folder}/checkpoint")
        r.query.awaitTermination()
        return r

    run()
    write_file(spark, landing, made_up_trips(30, 50, "A"))
    write_file(spark, landing, made_up_trips(10, 5, "C"))
    r = run()
    run()  # nothing new: nothing changes
    all_trips = spark.read.parquet(landing)
    matched = ts.matched_trips(all_trips, keys)
    want = ts.hourly_series(matched).where("counts > 0")
    got = r.result()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.agg(F.sum("counts")).first()[0] == 90


def test_replayed_batch_replaces_itself(spark):
    table = UpsertTable(spark, f"{run_folder(spark, 'test-upsert')}/t", ["k"], "k string, v bigint")
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v bigint"), 0)
    table.write_batch(spark.createDataFrame([("a", 5)], "k string, v bigint"), 1)
    table.write_batch(spark.createDataFrame([("a", 5)], "k string, v bigint"), 1)
    assert sorted(table.current().collect()) == [("a", 5), ("b", 1)]


def test_compaction_keeps_the_latest_values(spark):
    schema = "k string, v bigint"
    table = UpsertTable(spark, f"{run_folder(spark, 'test-compact')}/t", ["k"], schema, compact_every=3)
    expected = {}
    for b in range(8):
        rows = [(f"k{b % 4}", b), (f"k{(b + 1) % 5}", 10 * b)]
        for k, v in rows:
            expected[k] = v
        table.write_batch(spark.createDataFrame(rows, schema), b)
    assert dict(table.current().collect()) == expected
