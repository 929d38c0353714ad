from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from spokewise.functions.names import clean_name, clean_names
from spokewise.jobs import batch, ranking, stations, trips
from spokewise.operators import trips as tr
from spokewise.operators.sampling import sample_exact
from spokewise.sources.tables import TableSet

from conftest import assert_same_rows


def test_sample_is_exact_and_a_sub_multiset(spark, sf01):
    rides = TableSet(spark, sf01).rides()
    for n in (0, 1, 777, 5000):
        got = sample_exact(rides, n)
        assert got.count() == n
        assert got.exceptAll(rides).count() == 0
    assert sample_exact(rides, 10 ** 9).count() == rides.count()
    # The same seed draws the same rows.
    assert sorted(sample_exact(rides, 300).collect()) == sorted(sample_exact(rides, 300).collect())


def test_sample_keeps_repeated_rows_apart(spark):
    # Made-up rows for the test: 50 copies of one row and 50 distinct rows.
    rows = [("same",)] * 50 + [(f"r{i}",) for i in range(50)]
    df = spark.createDataFrame(rows, "ride_id string")
    got = sample_exact(df, 60)
    assert got.count() == 60 and got.exceptAll(df).count() == 0


def test_ordered_ranking_positions_follow_report_order(spark, sf001):
    rows = ranking.ordered_ranking(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.ntacode, r.station_rank, r.short_name) for r in sorted(rows, key=lambda r: r.position)]
    expected = sorted(keys, key=lambda k: k[2])
    expected = sorted(expected, key=lambda k: k[1])
    expected = sorted(expected, key=lambda k: k[0], reverse=True)
    assert keys == expected


def test_zone_geojson_round_trip_is_exact(spark, sf001):
    back = batch.zone_geojson_sink(spark, sf001)
    scan = stations.geojson_zone_scan(spark, sf001)
    assert_same_rows(back, scan.collect(), columns=scan.columns)


def test_rank_laws(spark, sf001):
    rows = ranking.join_zone_size(spark, sf001).collect()
    by_zone = {}
    for r in rows:
        assert 1 <= r.station_rank <= r.stations_count
        by_zone.setdefault(r.ntacode, set()).add(r.station_rank)
    for ranks in by_zone.values():
        assert ranks == set(range(1, max(ranks) + 1))


def test_approx_top_stays_in_bounds(spark, sf01):
    exact = {}
    for r in ranking.trips_per_zone_station(spark, sf01).collect():
        exact.setdefault(r.ntacode, {})[r.short_name] = r.trips
    top = ranking.approx_top_stations_per_zone(spark, sf01).collect()
    for r in top:
        counts = sorted(exact[r.ntacode].values(), reverse=True)
        kth = counts[min(3, len(counts)) - 1]
        assert abs(r.est_trips - exact[r.ntacode][r.short_name]) <= 0.01 * exact[r.ntacode][r.short_name]
        assert exact[r.ntacode][r.short_name] >= 0.99 * kth
    per_zone = {}
    for r in top:
        per_zone.setdefault(r.ntacode, []).append(r.position)
    for code, positions in per_zone.items():
        assert sorted(positions) == list(range(1, min(3, len(exact[code])) + 1))


def test_approx_counts_within_five_percent(spark, sf01):
    exact = {r.ntacode: r.stations_count for r in stations.stations_per_zone(spark, sf01).collect()}
    for r in stations.approx_stations_per_zone(spark, sf01).collect():
        assert abs(r.stations_estimate - exact[r.ntacode]) <= 0.05 * exact[r.ntacode]
    active = {r.ntacode: r.stations_count for r in ranking.active_stations_per_zone(spark, sf01).collect()}
    for r in ranking.approx_active_stations_per_zone(spark, sf01).collect():
        assert abs(r.stations_estimate - active[r.ntacode]) <= 0.05 * active[r.ntacode]


def test_one_load_id_per_run(spark, sf001):
    first = {r.uuid for r in trips.tag_batch(spark, sf001).select("uuid").distinct().collect()}
    second = {r.uuid for r in trips.tag_batch(spark, sf001).select("uuid").distinct().collect()}
    assert len(first) == 1 and len(second) == 1 and first != second
    assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", first.pop())


def test_month_range_rules(spark, sf001):
    rides = TableSet(spark, sf001).rides()
    with pytest.raises(ValueError):
        tr.month_range_scan(rides, "2022-03", "2022-01")
    with pytest.raises(ValueError):
        tr.month_range_scan(rides, "2022-13", "2023-01")
    assert tr.month_range_scan(rides, "2030-01", "2030-02").count() == 0
    rv = tr.month_range_scan(rides, "2021-01", "2023-12", "RV")
    assert rv.where(~F.col("archive").startswith("RV-")).count() == 0
    assert rv.count() == rides.where(F.col("archive").startswith("RV-")).count()


def test_clean_names_rule_and_collisions(spark):
    assert clean_name("Start Station ID") == "start_station_id"
    assert clean_name("birth  year") == "birth_year"
    assert clean_name("NTACode") == "ntacode" and clean_name("__Shape_Area__") == "shape_area"
    df = spark.createDataFrame([(1, 2)], "`a b` int, `A-B` int")
    with pytest.raises(ValueError):
        clean_names(df)


def test_legacy_preparation(spark, odd):
    legacy = TableSet(spark, odd).rides_legacy()
    got = trips.legacy_ingest(spark, odd)
    assert got.count() == legacy.count()
    words = {r.gender for r in got.select("gender").distinct().collect()}
    assert {"unknown", "male", "female"} & words and "0" not in words and "nan" not in words
    nulls = legacy.where("start_station_id is null").count()
    assert got.where("start_station_id is null").count() == nulls
    assert got.where("start_weekday < 0 or start_weekday > 6 or start_hour > 23").count() == 0


def test_station_points_carry_wgs84(spark, sf001):
    df = stations.station_points(spark, sf001)
    assert df.schema["geometry"].metadata == {"crs": "EPSG:4326"}
    feed = {r.station_id: (r.lon, r.lat) for r in stations.station_feed_scan(spark, sf001).collect()}
    assert {r.station_id: (r.geometry.lon, r.geometry.lat) for r in df.collect()} == feed
