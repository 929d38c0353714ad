from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.operators import stations as so
from spokewise.operators import timeseries as ts
from spokewise.session import run_folder
from spokewise.sources.feed import read_station_feed
from spokewise.sources.tables import TableSet


def test_feed_json_round_trip(spark, sf001):
    feed = TableSet(spark, sf001).station_feed().drop("fetched_at")
    path = f"{run_folder(spark, 'test-feed')}/feed"
    feed.write.json(path)
    back = read_station_feed(spark, path, multi_line=False)
    want = sorted(so.station_feed_scan(feed).collect())
    assert sorted(so.station_feed_scan(back).collect()) == want


def brute_series(trips):
    out = {}
    by_station = {}
    for name, t in trips:
        by_station.setdefault(name, []).append(t.replace(minute=0, second=0, microsecond=0))
    for name, buckets in by_station.items():
        h, last = min(buckets), max(buckets)
        while h <= last:
            out[(name, h)] = buckets.count(h)
            h += timedelta(hours=1)
    return out


trip_times = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]),
              st.datetimes(min_value=datetime(2024, 3, 29), max_value=datetime(2024, 4, 2))),
    min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(trip_times)
def test_series_and_profile_match_brute_force(spark, trips):
    # Made-up trips for the test; the span covers the session zone's
    # daylight-saving change, which must not move any wall-clock hour.
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame(trips, "short_name string, ts timestamp_ntz")
        got = {(r.short_name, r.bucket): r.counts for r in ts.hourly_series(df).collect()}
        got_profile = {(r.short_name, r.start_hour): r.counts
                       for r in ts.hourly_profile(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = brute_series(trips)
    assert got == want
    profile = {}
    for (name, h), n in want.items():
        profile[(name, h.hour)] = profile.get((name, h.hour), 0) + n
    assert got_profile == profile
