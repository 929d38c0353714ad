"""Demand forecasts and station types, held to what they promise. Rows are made up."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.jobs import planning
from spokewise.jobs.profiles import current_keys, hourly_profile, matched_starts
from spokewise.operators import forecast as fc
from spokewise.operators.station_types import station_types
from spokewise.session import run_folder
from spokewise.sources.tables import TableSet

TRIP = "short_name string, ts timestamp_ntz"


@pytest.mark.parametrize("month", ["2022-07", "2023-01"])
def test_the_forecast_beats_plain_ones(spark, sf01, month):
    folder = run_folder(spark, "test-forecast")
    forecast = planning.station_demand_forecast(spark, sf01, month, folder)
    keys = current_keys(TableSet(spark, sf01))
    assert forecast.count() == 24 * keys.count() == forecast.select("short_name", "start_hour").distinct().count()
    assert forecast.where("expected_trips is null or expected_trips < 0 or isnan(expected_trips)").count() == 0
    report = spark.read.json(f"{folder}/errors").first()
    assert report.forecast_error < min(report.last_month_error, report.mean_day_error)
    # The report's plain errors, counted again in a loop.
    trips = matched_starts(TableSet(spark, sf01)).collect()
    start = datetime.fromisoformat(f"{month}-01")
    number = fc.month_number(start.date())
    count = defaultdict(int)
    for name, ts in trips:
        count[fc.month_number(ts.date()), name, ts.hour] += 1
    rows = [(row.short_name, row.start_hour) for row in forecast.collect()]
    assert report.last_month_error == sum((count[number, *row] - count[number - 1, *row]) ** 2 for row in rows)
    assert report.trips == sum(count[number, *row] for row in rows)


def test_later_trips_do_not_change_the_forecast(spark):
    keys = spark.createDataFrame([("A",), ("B",), ("new",)], "short_name string")
    rows = [("A", datetime(2022, month, day, 8)) for month in range(3, 7) for day in range(1, 21)]
    rows += [("B", datetime(2022, month, 5, 17)) for month in range(3, 7)]
    later = [("B", datetime(2022, 7, 1)), *[("new", datetime(2022, 9, 9, 9))] * 50]
    before, after = (fc.demand_forecast(spark.createDataFrame(x, TRIP), keys, date(2022, 7, 1)).orderBy("short_name", "start_hour").collect()
                     for x in (rows, rows + later))
    assert before == after
    expected = {(row.short_name, row.start_hour): row.expected_trips for row in before}
    assert expected["A", 8] == pytest.approx(20, rel=0.15) and expected["new", 9] == 0
    nothing = fc.demand_forecast(spark.createDataFrame([], TRIP), keys, date(2022, 7, 1))
    assert nothing.count() == 72 and nothing.agg(F.sum("expected_trips")).first()[0] == 0
    assert fc.forecast_errors(nothing, spark.createDataFrame([], TRIP), date(2022, 7, 1)).count() == 0


def test_fitting_more_months_keeps_no_more_rows(spark, monkeypatch):
    kept = []

    def materialize(df):
        kept.append(df.count())
        return df

    monkeypatch.setattr(fc, "materialize", materialize)
    monkeypatch.setattr(fc, "COUNTS_PER_TASK", 7, raising=False)
    names = [f"S{i}" for i in range(20)]
    trips = [(name, datetime(2022, month, 3, 8)) for name in names for month in range(1, 12)]
    keys = spark.createDataFrame([(name,) for name in names], "short_name string")
    forecast = fc.demand_forecast(spark.createDataFrame(trips, TRIP), keys, date(2022, 12, 1))
    assert forecast.agg(F.sum("expected_trips")).first()[0] == pytest.approx(20, rel=0.1)
    # A row for each count, then one for each station.
    assert kept == [len(trips), len(names)]


def _check_types(profile, found, groups):
    counts = defaultdict(lambda: np.zeros(24))
    for row in profile.collect():
        counts[row.short_name][row.start_hour] = row.counts
    curves = {name: n / n.sum() for name, n in counts.items()}
    types = {row.short_name: row.station_type for row in found}
    assert set(types) == set(curves) and len(found) == len(curves)
    assert set(types.values()) == set(range(1, min(groups, len({tuple(c) for c in curves.values()})) + 1))
    means = {t: np.mean([curves[name] for name in curves if types[name] == t], axis=0) for t in set(types.values())}
    for row in found:
        away = {t: np.linalg.norm(curves[row.short_name] - mean) for t, mean in means.items()}
        assert row.distance == pytest.approx(away[row.station_type], abs=1e-6)
        assert away[row.station_type] <= min(away.values()) + 1e-6
    assert len({(tuple(curves[name]), types[name]) for name in types}) == len({tuple(c) for c in curves.values()})


def test_station_types_keep_their_laws(spark, sf01, odd):
    for tables in (sf01, odd):
        _check_types(hourly_profile(spark, tables), planning.station_types(spark, tables).collect(), 6)


def test_few_curves_make_few_types(spark):
    kind = "short_name string, start_hour int, counts bigint"
    rows = [("A", 8, 1), ("A", 9, 2), ("B", 8, 3), ("B", 9, 6), ("C", 7, 5), ("D", 7, 0), ("D", 20, 1)]
    profile = spark.createDataFrame(rows, kind)
    _check_types(profile, station_types(profile).collect(), 6)
    _check_types(profile, station_types(profile, 2).collect(), 2)
    assert station_types(spark.createDataFrame([], kind)).count() == 0
