from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spokewise.jobs import profiles
from spokewise.operators import timeseries as ts

from conftest import assert_same_rows

HOURLY_JOBS = ["hourly_series", "hourly_profile", "hourly_profile_stop",
               "weekday_hour_profile", "hourly_mean", "hourly_profile_by_system"]


def test_profile_laws(spark, sf01):
    series = profiles.hourly_series(spark, sf01)
    profile = profiles.hourly_profile(spark, sf01)
    # The profile equals the series folded by hour of day.
    assert_same_rows(profile, ts.profile_from_series(series).collect())
    per_station = profile.groupBy("short_name").count().agg(F.max("count")).first()[0]
    assert per_station <= 24
    matched = profiles.matched_starts(__import__("spokewise.sources.tables", fromlist=["TableSet"])
                                      .TableSet(spark, sf01)).count()
    assert profile.agg(F.sum("counts")).first()[0] == matched


def test_short_spans_and_zero_hours(spark):
    # Made-up trips for the test: a span over midnight and a span over a day.
    rows = [("a", "2022-01-31 22:15:00"), ("a", "2022-01-31 22:59:59"), ("a", "2022-02-01 01:00:00"),
            ("b", "2022-01-30 08:05:00"), ("b", "2022-01-31 08:10:00"), ("b", "2022-02-01 09:30:00"),
            ("c", "2022-02-01 00:30:00")]
    matched = (spark.createDataFrame(rows, "short_name string, t string")
               .select("short_name", F.col("t").cast("timestamp_ntz").alias("ts")))
    prof = {(r.short_name, r.start_hour): r.counts for r in ts.hourly_profile(matched).collect()}
    assert {h: n for (s, h), n in prof.items() if s == "a"} == {22: 2, 23: 0, 0: 0, 1: 1}
    b = {h: n for (s, h), n in prof.items() if s == "b"}
    assert len(b) == 24 and b[8] == 2 and b[9] == 1 and sum(b.values()) == 3
    assert {h: n for (s, h), n in prof.items() if s == "c"} == {0: 1}
    series = ts.hourly_series(matched)
    assert series.where("short_name = 'b'").count() == 50


def test_profile_ignores_session_time_zone(spark, sf001):
    base = sorted(profiles.hourly_profile(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        shifted = sorted(profiles.hourly_profile(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == shifted


def test_station_lookup_is_exact(spark, sf001):
    prof = profiles.hourly_profile(spark, sf001)
    assert ts.station_lookup(prof, None).count() == 0
    assert ts.station_lookup(prof, "").count() == 0
    assert ts.station_lookup(prof, " 2000.01").count() == 0
    assert ts.station_lookup(prof, "2000.01").count() == 24
