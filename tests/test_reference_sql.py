"""Every job with reference SQL returns the rows that SQL states."""

from __future__ import annotations

import importlib

import pytest

JOB_MODULES = ["profiles", "stations", "ranking", "trips", "archives", "feeds", "lookups", "batch", "streams", "planning"]


def job_function(name):
    for module in JOB_MODULES:
        try:
            mod = importlib.import_module(f"spokewise.jobs.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


# A station listed twice in one snapshot with other attributes is open to the SQL.
TIES_OPEN = {("station_history", "odd")}
ALREADY_COVERED = {"hourly_series", "hourly_profile", "hourly_profile_stop",
                   "weekday_hour_profile", "hourly_mean", "hourly_profile_by_system"}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_dedupe_laws(spark, request, scale):
    from pyspark.sql import functions as F
    from spokewise.operators.trips import archive_yyyymm
    from spokewise.sources.tables import TableSet
    rides = TableSet(spark, request.getfixturevalue(scale)).rides()
    got = job_function("dedupe_trips")(spark, request.getfixturevalue(scale))
    assert got.count() == rides.select("ride_id").distinct().count()
    assert got.groupBy("ride_id").count().where("count > 1").count() == 0
    latest = rides.groupBy("ride_id").agg(F.max(archive_yyyymm(F.col("archive"))).alias("m"))
    chosen = got.select("ride_id", archive_yyyymm(F.col("archive")).alias("m"))
    assert chosen.join(latest, ["ride_id", "m"], "left_anti").count() == 0
    assert got.select(*rides.columns).subtract(rides).count() == 0
