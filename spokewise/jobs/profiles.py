"""Hourly demand jobs over a folder of tables (see ``sources.tables``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators import stations as st
from spokewise.operators import timeseries as ts
from spokewise.operators.trips import archive_system
from spokewise.plans.incremental import HourlyProfileState
from spokewise.session import run_folder
from spokewise.sources.tables import TableSet


def current_keys(tables: TableSet) -> DataFrame:
    return st.station_keys(st.current_stations(tables.station_feed()))


def matched_starts(tables: TableSet) -> DataFrame:
    return ts.matched_trips(tables.rides(), current_keys(tables))


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per current station and clock hour, empty hours filled with 0."""
    return ts.hourly_series(matched_starts(TableSet(spark, tables_dir)))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per current station and hour of day: the serving table."""
    return ts.hourly_profile(matched_starts(TableSet(spark, tables_dir)))


def hourly_profile_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips ending per current station and hour of day."""
    tables = TableSet(spark, tables_dir)
    matched = ts.matched_trips(tables.rides(), current_keys(tables),
                               key_col="end_station_id", time_col="ended_at")
    return ts.hourly_profile(matched, hour_col="stop_hour")


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per current station, weekday and hour of day."""
    return ts.weekday_hour_profile(matched_starts(TableSet(spark, tables_dir)))


def hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the weekday totals per station and hour, one decimal."""
    return ts.hourly_mean(ts.weekday_hour_profile(matched_starts(TableSet(spark, tables_dir))))


def nest_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's hourly profile rows as one sorted list of records."""
    return ts.nest_by_station(hourly_profile(spark, tables_dir))


def station_lookup(spark: SparkSession, tables_dir: str, short_name: str = "2000.01") -> DataFrame:
    """The hourly profile of one station, ``start_hour, counts``."""
    return ts.station_lookup(hourly_profile(spark, tables_dir), short_name)


def hourly_profile_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly profile per bike-share system, told apart by the archive name."""
    tables = TableSet(spark, tables_dir)
    system = archive_system(F.col("archive"))
    trips = tables.rides().withColumn("system", system)
    matched = ts.matched_trips(trips, current_keys(tables), extra=["system"])
    prof = ts.hourly_profile(matched, key=["system", "short_name"])
    return prof.select("system", "short_name", "start_hour", "counts")


def incremental_hourly_profile(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hourly profile from counts kept per archive month.

    The counts stay in ``state_dir``, so that a later run adds new archives only.
    """
    tables = TableSet(spark, tables_dir)
    folder = state_dir or run_folder(spark, "incremental_hourly_profile")
    state = HourlyProfileState(spark, folder)
    state.merge(tables.rides())
    return state.publish(current_keys(tables), f"{folder}/summary_hourly")


def station_return_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips ending minus trips starting, per current station and hour of day."""
    tables = TableSet(spark, tables_dir)
    return ts.return_imbalance(tables.rides(), current_keys(tables))
