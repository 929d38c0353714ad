"""Stream jobs: they read the tables of a folder where they lie, as files arrive.

With a ``state_dir`` a job goes on where its last run stopped and reads new
files only; without one it reads all files once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.jobs.profiles import current_keys
from spokewise.jobs.stations import station_zones
from spokewise.plans.ingest import LandingFolder
from spokewise.session import is_folder, run_folder
from spokewise.sources import tables as tb
from spokewise.streaming import jobs as sj

FILES_PER_BATCH = 1000


def _arrivals(tables: tb.TableSet, name: str, files_per_batch: int) -> DataFrame:
    """Rows of a table as a stream of its files."""
    reader = (tables.spark.readStream.schema(tables.table(name).schema)
              .option("maxFilesPerTrigger", files_per_batch))
    if is_folder(tables.spark, tables.path(name)):
        return reader.parquet(tables.path(name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables.folder)


def stream_hourly_series(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Trips per current station and clock hour, for hours with trips."""
    tables = tb.TableSet(spark, tables_dir)
    folder = state_dir or run_folder(spark, "stream_hourly_series")
    run = sj.hourly_series_stream(_arrivals(tables, tb.RIDES, files_per_batch), current_keys(tables),
                                  folder, f"{folder}/checkpoint")
    run.query.awaitTermination()
    return run.result()


def stream_hourly_profile(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The hourly profile, kept current by a stream of trips."""
    tables = tb.TableSet(spark, tables_dir)
    folder = state_dir or run_folder(spark, "stream_hourly_profile")
    run = sj.hourly_profile_stream(_arrivals(tables, tb.RIDES, files_per_batch), current_keys(tables),
                                   folder, f"{folder}/checkpoint")
    run.query.awaitTermination()
    return run.result()


def _count_stations(spark: SparkSession, tables_dir: str, folder: str, files_per_batch: int, ranked: bool) -> DataFrame:
    tables = tb.TableSet(spark, tables_dir)
    run = sj.station_counts_stream(_arrivals(tables, tb.RIDES, files_per_batch), current_keys(tables),
                                   station_zones(tables), folder, f"{folder}/checkpoint", ranked)
    run.query.awaitTermination()
    return run.result()


def stream_rank_stations(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The ranking within zones, kept current by a stream of trips."""
    return _count_stations(spark, tables_dir, state_dir or run_folder(spark, "stream_rank_stations"), files_per_batch, True)


def stream_trips_per_zone_station(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Trips per zone and station, kept current by a stream of trips."""
    folder = state_dir or run_folder(spark, "stream_trips_per_zone_station")
    return _count_stations(spark, tables_dir, folder, files_per_batch, False)


def quiet_stations(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                   files_per_batch: int = FILES_PER_BATCH, hours: int = 24) -> DataFrame:
    """Stations where no trip started for a day: they may be broken, blocked or empty."""
    tables = tb.TableSet(spark, tables_dir)
    folder = state_dir or run_folder(spark, "quiet_stations")
    run = sj.quiet_stations_stream(_arrivals(tables, tb.RIDES, files_per_batch), current_keys(tables),
                                   folder, f"{folder}/checkpoint", hours)
    run.query.awaitTermination()
    return run.result()


def stream_ingest_archives(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Trips of every archive's latest readable upload, landed as uploads arrive."""
    folder = state_dir or run_folder(spark, "stream_ingest_archives")
    uploads = _arrivals(tb.TableSet(spark, tables_dir), tb.TRIP_ARCHIVES, files_per_batch).withColumn(
        "modification_time", F.col("modification_time").cast("timestamp_ntz"))
    sj.archive_ingest_stream(uploads, f"{folder}/landed", f"{folder}/checkpoint", spread=True).awaitTermination()
    return LandingFolder(spark, f"{folder}/landed").trips().select(
        "ride_id", "started_at", "ended_at", "start_station_id", "end_station_id", "member_casual", "archive")
