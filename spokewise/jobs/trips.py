"""Trip preparation jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.names import clean_names as clean_column_names
from spokewise.jobs.profiles import current_keys
from spokewise.jobs.stations import station_zones
from spokewise.operators import ranking as rk
from spokewise.operators import stations as st
from spokewise.operators import timeseries as ts
from spokewise.operators import trips as tr
from spokewise.operators.joins import bounded_broadcast, materialize
from spokewise.operators.sampling import sample_exact
from spokewise.plans.trip_history import TripHistory
from spokewise.session import run_folder
from spokewise.sources.tables import TableSet


def rename_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with the job's column names."""
    return tr.rename_trips(TableSet(spark, tables_dir).rides())


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with hour, day and weekday of their start and stop times."""
    df = tr.calendar_parts(TableSet(spark, tables_dir).rides())
    return df.select("ride_id", "started_at", "ended_at", "start_hour", "start_day",
                     "start_weekday", "stop_hour", "stop_day", "stop_weekday")


def recode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old-layout trips with gender codes decoded."""
    df = tr.recode_values(TableSet(spark, tables_dir).rides_legacy())
    return df.select("bikeid", "starttime", "tripduration", "gender")


def clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old-layout trips with cleaned column names."""
    return clean_column_names(TableSet(spark, tables_dir).rides_legacy())


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old-layout trips with text station ids."""
    df = tr.normalize_keys(TableSet(spark, tables_dir).rides_legacy())
    return df.select("bikeid", "starttime", "start_station_id", "end_station_id")


def tag_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips stamped with one load id."""
    return tr.tag_batch(TableSet(spark, tables_dir).rides()).select("ride_id", "archive", "uuid")


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ride id, the latest delivered version."""
    return tr.dedupe_trips(TableSet(spark, tables_dir).rides())


def dedupe_new_month(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The same rows as :func:`dedupe_trips`, kept in ``state_dir``, where new archives join the earlier ones.

    Without a history there, the latest month joins that of all months before it.
    """
    rides = TableSet(spark, tables_dir).rides()
    history = TripHistory(spark, state_dir or run_folder(spark, "dedupe_new_month"))
    if history.trips() is None:
        month = tr.archive_yyyymm(F.col("archive"))
        history.merge(rides.where(~(month == rides.agg(F.max(month)).first()[0]) | month.isNull()))
    return history.merge(rides)


def union_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and old-layout trips in one table, columns aligned by name."""
    tables = TableSet(spark, tables_dir)
    return tr.union_months(tables.rides(), tables.rides_legacy())


def month_range_scan(spark: SparkSession, tables_dir: str, first: str = "2022-01",
                     last: str = "2022-02", system: str = "main") -> DataFrame:
    """Trips of an inclusive range of archive months for one system."""
    df = tr.month_range_scan(TableSet(spark, tables_dir).rides(), first, last, system)
    return df.select("ride_id", "started_at", "start_station_id", "archive", "system",
                     "source_month")


def legacy_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old-layout trips prepared like current ones, written and read back."""
    out = f"{run_folder(spark, 'legacy_ingest')}/legacy_trips"
    tr.prepare_legacy(TableSet(spark, tables_dir).rides_legacy()).write.parquet(out)
    return spark.read.parquet(out)


def enriched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared trips with current start and stop short names."""
    tables = TableSet(spark, tables_dir)
    return tr.enriched_trips(tr.prepared_trips(tables.rides()), current_keys(tables))


def sample_trips(spark: SparkSession, tables_dir: str, n: int = 40_000) -> DataFrame:
    """Exactly n trips drawn without replacement."""
    rides = TableSet(spark, tables_dir).rides()
    return sample_exact(rides, n).select("ride_id", "started_at", "start_station_id", "archive")


def sampled_hourly_profile(spark: SparkSession, tables_dir: str, n: int = 40_000) -> DataFrame:
    """Interactive analysis: trips joined to stations, sampled, then profiled.

    Counts non-null trip ids, as the analysis does.
    """
    tables = TableSet(spark, tables_dir)
    joined = rk.join_start_station(tables.rides(), current_keys(tables))
    sample = sample_exact(joined, n).where(F.col("start_short_name").isNotNull())
    matched = sample.select(F.col("start_short_name").alias("short_name"),
                            F.col("started_at").alias("ts"), "ride_id")
    return ts.hourly_profile(matched, count_col="ride_id")


def sampled_zone_ranking(spark: SparkSession, tables_dir: str, n: int = 40_000) -> DataFrame:
    """Interactive ranking: zone sizes and ranks from a trip sample."""
    tables = TableSet(spark, tables_dir)
    sample = sample_exact(tables.rides(), n)
    matched = ts.matched_trips(sample, current_keys(tables))
    station_trips = materialize(rk.trips_per_station(matched))
    counts = rk.trips_per_zone_station(station_trips, station_zones(tables))
    return rk.join_zone_size(rk.rank_stations(counts), rk.active_stations_per_zone(counts))


def hourly_profile_all_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hourly profile over current and old-layout trips."""
    tables = TableSet(spark, tables_dir)
    mapping = bounded_broadcast(st.legacy_station_map(tables.station_feed())
                                .select("legacy_id", F.col("short_name").alias("_mapped")))
    legacy = tables.rides_legacy()
    old = (legacy.join(mapping, legacy["start_station_id"] == mapping["legacy_id"], "left")
           .select(F.col("_mapped").alias("start_key"), F.col("starttime").alias("started_at")))
    new = tables.rides().select(F.col("start_station_id").alias("start_key"), "started_at")
    matched = ts.matched_trips(new.unionByName(old), current_keys(tables), key_col="start_key")
    return ts.hourly_profile(matched)


def station_trip_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and median ride time from each current station to each other one."""
    tables = TableSet(spark, tables_dir)
    return tr.trip_times(tables.rides(), current_keys(tables))


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is repeated, re-issued, late or unusable in each landed archive."""
    tables = TableSet(spark, tables_dir)
    return tr.quality_report(tables.rides(), current_keys(tables))
