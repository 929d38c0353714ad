from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spokewise.jobs import feeds, lookups, profiles
from spokewise.plans import station_history as sh
from spokewise.plans.incremental import HourlyProfileState, archive_month
from spokewise.session import run_folder
from spokewise.sources.tables import TableSet

from conftest import assert_same_rows, duck_rows
from spokewise.jobs.reference_sql import reference_sql


def _null_first(attrs):
    return tuple((v is not None, v if v is not None else 0) for v in attrs)


def members(feed_rows):
    """Station attributes per snapshot; differing copies in one snapshot keep
    the greatest, nulls ordered first."""
    out = {}
    for doc in feed_rows:
        for s in doc.data.stations:
            attrs = (s.short_name, s.name, s.lon, s.lat, s.capacity)
            key = (s.station_id, doc.last_updated)
            if key not in out or _null_first(attrs) > _null_first(out[key]):
                out[key] = attrs
    return out


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_station_history_brute_force(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    feed = TableSet(spark, tables_dir).station_feed().collect()
    snaps = sorted({d.last_updated for d in feed})
    m = members(feed)
    want = []
    for sid in {k[0] for k in m}:
        run = None
        for i, t in enumerate(snaps):
            attrs = m.get((sid, t))
            if run and (attrs != run[1]):
                want.append((sid, run[0], t, *run[1]))
                run = None
            if attrs is not None and run is None:
                run = (t, attrs)
            if attrs is None:
                run = None
        if run:
            want.append((sid, run[0], None, *run[1]))
    got = feeds.station_history(spark, tables_dir)
    assert_same_rows(got.select("station_id", "valid_from", "valid_to", *sh.ATTRIBUTES), want)


def test_refresh_is_order_free_and_idempotent(spark, sf001):
    feed = TableSet(spark, sf001).station_feed()
    at_once = sh.merge_snapshots(feed)
    table = None
    for (t,) in sorted(feed.select("last_updated").distinct().collect()):
        table = sh.merge_snapshots(feed.where(F.col("last_updated") == t), table)
    again = sh.merge_snapshots(feed, table)
    assert_same_rows(table, at_once.collect())
    assert_same_rows(again, at_once.collect())
    assert at_once.where("active").count() > 0 and at_once.where("not active").count() > 0


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_refresh_matches_reference_sql(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    got = feeds.refresh_stations(spark, tables_dir)
    assert_same_rows(got, duck_rows(tables_dir, reference_sql("refresh_stations")))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_serve_lookups(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    got = lookups.serve_hourly_lookups(spark, tables_dir)
    reqs = TableSet(spark, tables_dir).lookups().collect()
    prof = {}
    for r in profiles.hourly_profile(spark, tables_dir).collect():
        prof.setdefault(r.short_name, set()).add((r.start_hour, r.counts))
    answers = {r.request_id: r for r in got.collect()}
    assert len(answers) == len(reqs)
    for q in reqs:
        a = answers[q.request_id]
        if q.short_name is None:
            assert a.status == 204 and a.data is None
        else:
            assert a.status == 200
            assert {(d.start_hour, d.counts) for d in a.data} == prof.get(q.short_name, set())
            assert len(a.data) == len(prof.get(q.short_name, ()))


def test_incremental_profile_equals_full_and_repeats_change_nothing(spark, sf001):
    tables = TableSet(spark, sf001)
    keys, rides = profiles.current_keys(tables), tables.rides()
    state = HourlyProfileState(spark, run_folder(spark, "test-incremental"))
    state.merge(rides.where(archive_month() < 202201))
    early = state.months()
    state.merge(rides)
    assert early and early == [month for month in state.months() if month < 202201]
    state.merge(rides, again=state.months()[3:5])
    state.merge(rides.limit(0))
    want = profiles.hourly_profile(spark, sf001).collect()
    assert_same_rows(state.profile(keys), want)
    # The stations may change after a month was merged.
    some = keys.where("short_name < '4'")
    assert_same_rows(state.profile(some), [r for r in want if r.short_name < "4"])


def test_kept_state_takes_new_snapshots_alone(spark, sf001):
    feed = TableSet(spark, sf001).station_feed()
    folder = run_folder(spark, "test-snapshots")
    newest = feed.agg(F.max("last_updated")).first()[0]
    for part, rows in (("old", feed.where(F.col("last_updated") < newest)), ("new", feed.where(F.col("last_updated") == newest))):
        rows.write.parquet(f"{folder}/{part}/station_feed.parquet")
    for job in (feeds.refresh_stations, feeds.station_history):
        for part in ("old", "new", "new"):
            got = job(spark, f"{folder}/{part}", state_dir=f"{folder}/state")
        assert_same_rows(got, job(spark, sf001).collect())
