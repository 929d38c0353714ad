"""Plan shape: pruned scans, pushed filters, no nested-loop joins."""

from __future__ import annotations

import contextlib
import io

from spokewise.jobs import profiles, trips
from spokewise.operators import spatial as sp
from spokewise.operators import stations as st
from spokewise.sources import zones as zn
from spokewise.sources.tables import TableSet


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_profile_reads_two_trip_columns_and_broadcasts_keys(spark, sf001):
    text = plan(profiles.hourly_profile(spark, sf001))
    assert "ReadSchema: struct<started_at:timestamp_ntz,start_station_id:string>" in text
    assert "BroadcastHashJoin LeftSemi" in text
    assert "NestedLoop" not in text and "Cartesian" not in text


def test_month_range_filter_reaches_the_scan(spark, sf001):
    text = plan(trips.month_range_scan(spark, sf001, "2021-03", "2021-05"))
    assert "GreaterThanOrEqual(archive,202103)" in text and "LessThan(archive,202106)" in text


def test_point_in_polygon_is_an_equi_join(spark, sf001):
    tables = TableSet(spark, sf001)
    stations = st.current_stations(tables.station_feed())
    zones = zn.geojson_zone_scan(tables.zones())
    points = stations.select(*sp.STATION_ATTRS, stations["lon"].alias("x"), stations["lat"].alias("y"))
    text = plan(sp.point_zone_matches(points, sp.zone_edges(zones), sp.STATION_ATTRS))
    assert "BroadcastHashJoin Inner" in text
    assert "NestedLoop" not in text and "Cartesian" not in text


def test_only_archive_unpacking_runs_python(spark, sf001):
    assert "Python" not in plan(profiles.hourly_series(spark, sf001))


def test_broadcast_only_below_the_bound(spark):
    from spokewise.operators.joins import bounded_broadcast
    big = spark.range(100000).withColumnRenamed("id", "k")
    small = spark.range(50).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(big.join(bounded_broadcast(small, max_rows=100), "k"))
        over = plan(big.join(bounded_broadcast(small, max_rows=10), "k"))
        assert "BroadcastHashJoin" not in over and "SortMergeJoin" in over
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
