"""The stored trip history equals one deduplication of all trips and does not shuffle the past."""

from __future__ import annotations

from pyspark.sql import functions as F

from spokewise.operators.trips import archive_yyyymm, dedupe_trips
from spokewise.plans.trip_history import TripHistory
from spokewise.session import run_folder
from spokewise.sources.tables import TableSet


def test_new_archives_join_the_history_in_place(spark, odd):
    rides = TableSet(spark, odd).rides()
    month = archive_yyyymm(F.col("archive"))
    folder = run_folder(spark, "test-trip-history")
    # The archives in between arrive last.
    steps = [rides.where(month < 202110), rides.where(month >= 202205), rides]
    TripHistory(spark, folder).merge(steps[0])
    plan = TripHistory(spark, folder).merged(steps[1])._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    for step in steps[1:]:
        found = TripHistory(spark, folder).merge(step)
    whole = dedupe_trips(rides)
    assert found.count() == whole.count() and found.exceptAll(whole).isEmpty()
    versions = TripHistory(spark, folder)._versions(f"{folder}/trips")
    TripHistory(spark, folder).merge(rides)
    assert TripHistory(spark, folder)._versions(f"{folder}/trips") == versions  # nothing new, nothing written
