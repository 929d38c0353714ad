"""Batch job, report and staging jobs over a folder of tables.

Jobs that write reports put them in a fresh folder under the session's
checkpoint root and return what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.jobs.profiles import current_keys
from spokewise.jobs.ranking import zone_ranks
from spokewise.jobs.stations import station_zones
from spokewise.operators import spatial as sp
from spokewise.operators import stations as st
from spokewise.operators import timeseries as ts
from spokewise.operators import trips as tr
from spokewise.plans import batch, ingest
from spokewise.session import run_folder
from spokewise.sinks import reports
from spokewise.sinks.staging import save_stage
from spokewise.sources import zones as zn
from spokewise.sources.feed import read_station_feed
from spokewise.sources.tables import TableSet

RANKED_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("short_name", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("boroname", T.StringType()),
    T.StructField("ntaname", T.StringType()), T.StructField("ntacode", T.StringType()),
    T.StructField("station_rank", T.IntegerType()), T.StructField("stations_count", T.LongType()),
])
STATION_ZONE_PROPERTIES = ["station_id", "short_name", "name", "boroname", "ntaname", "ntacode"]


def _prepared(tables: TableSet, rides: DataFrame | None = None) -> batch.Prepared:
    rides = tables.rides() if rides is None else rides
    return batch.prepare(rides, tables.station_feed(), tables.zones())


def prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared trips; station zones are built alongside."""
    return _prepared(TableSet(spark, tables_dir)).trips.select(*batch.PREPARED_COLUMNS)


def summarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The within-zone ranking with zone sizes (the profile is built too)."""
    return batch.summarize(_prepared(TableSet(spark, tables_dir))).zone_ranks


def publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked stations, as read back from the GeoJSON report publish writes."""
    prepared = _prepared(TableSet(spark, tables_dir))
    out = batch.publish(batch.summarize(prepared), prepared, run_folder(spark, "publish"))
    back = reports.read_point_geojson(spark, out.geojson_report, RANKED_SCHEMA)
    return back.select("station_id", "short_name", "name", "ntacode", "ntaname", "boroname",
                       "lon", "lat", "station_rank", "stations_count")


def run_batch_job(spark: SparkSession, tables_dir: str, first: str = "2022-01",
                  last: str = "2022-02", system: str = "main") -> DataFrame:
    """The whole job for a month range; returns the serving table's rows."""
    tables = TableSet(spark, tables_dir)
    return batch.run_batch_job(tables.rides(), tables.station_feed(), tables.zones(),
                               run_folder(spark, "run_batch_job"), first, last, system)


def hourly_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hourly report and read its records back."""
    tables = TableSet(spark, tables_dir)
    path = f"{run_folder(spark, 'hourly_json_sink')}/df_summary_hourly"
    reports.write_hourly_report(ts.hourly_profile(ts.matched_trips(tables.rides(), current_keys(tables))), path)
    return reports.read_hourly_report(spark, path)


def mean_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the mean-by-hour report and read its records back."""
    tables = TableSet(spark, tables_dir)
    matched = ts.matched_trips(tables.rides(), current_keys(tables))
    path = f"{run_folder(spark, 'mean_json_sink')}/aggs_by_hour"
    reports.write_mean_report(ts.hourly_mean(ts.weekday_hour_profile(matched)), path)
    return reports.read_mean_report(spark, path)


def ranking_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ranking report in report order and read it back."""
    path = f"{run_folder(spark, 'ranking_json_sink')}/df_station_ranking"
    reports.write_ranking_report(zone_ranks(TableSet(spark, tables_dir)), path)
    return reports.read_ranking_report(spark, path)


def geojson_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ranked stations as GeoJSON Features and read them back."""
    from spokewise.jobs.ranking import ranked_stations
    path = f"{run_folder(spark, 'geojson_sink')}/station_geo_ranked"
    reports.write_point_geojson(ranked_stations(spark, tables_dir), path, batch.RANKED_PROPERTIES)
    back = reports.read_point_geojson(spark, path, RANKED_SCHEMA)
    return back.select("station_id", "short_name", "name", "boroname", "ntaname", "ntacode",
                       "lon", "lat", "station_rank", "stations_count")


def station_zone_geojson_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the station-zone table as GeoJSON Features and read it back."""
    path = f"{run_folder(spark, 'station_zone_geojson_sink')}/station_zones"
    reports.write_point_geojson(station_zones(TableSet(spark, tables_dir)), path,
                                STATION_ZONE_PROPERTIES)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in STATION_ZONE_PROPERTIES])
    return reports.read_point_geojson(spark, path, schema)


def zone_geojson_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the zones as GeoJSON Features and read them back with the zone scan."""
    path = f"{run_folder(spark, 'zone_geojson_sink')}/zones"
    reports.write_zone_geojson(zn.zone_features(TableSet(spark, tables_dir).zones()), path)
    return reports.read_zone_geojson(spark, path)


def stage_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a run's intermediate tables, reload them, return the station zones."""
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "stage_tables")
    merged = save_stage(tr.union_months(tables.rides(), tables.rides_legacy()), folder, "merged_trips")
    rides = merged.where(F.col("ride_id").isNotNull() | F.col("started_at").isNotNull())
    rides = rides.select(*tables.rides().columns)
    trips = tr.prepared_trips(rides).withColumns({"system": tr.archive_system(F.col("archive")),
                                                  "source_month": tr.archive_month(F.col("archive"))})
    save_stage(trips, folder, "prepared_trips")
    stations = save_stage(st.current_stations(tables.station_feed()), folder, "stations")
    zones = save_stage(zn.geojson_zone_scan(tables.zones()), folder, "zones")
    staged = save_stage(sp.spatial_join(stations, zones), folder, "station_zones")
    return staged.select("station_id", "short_name", "name", "ntacode", "ntaname", "boroname",
                         "lon", "lat")


def archives_to_reports(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                        first: str | None = None, last: str | None = None, system: str | None = None,
                        feed_path: str | None = None, zones_path: str | None = None,
                        jdbc_url: str | None = None) -> DataFrame:
    """From raw archives to published reports; returns the serving table's rows.

    Trips land in ``state_dir``, where a later run loads only new uploads. Months
    (YYYY-MM) and system choose among the archives; all are taken by default.
    ``feed_path`` and ``zones_path`` name JSON files to use in place of the tables.
    """
    tables = TableSet(spark, tables_dir)
    folder = state_dir or run_folder(spark, "archives_to_reports")
    uploads = tr.select_archives(tables.trip_archives(), "path", first, last, system)
    nothing = spark.createDataFrame([], ingest.LOG_SCHEMA)
    ingest.land_archives(uploads, nothing, folder, spread=True, latest_readable=True)
    trips = tr.select_archives(ingest.LandingFolder(spark, folder).trips(), "archive", first, last, system)
    feed = read_station_feed(spark, feed_path) if feed_path else tables.station_feed()
    features = zn.read_geojson_features(spark, zones_path, multi_line=True) if zones_path else tables.zones()
    prepared = batch.prepare(trips, feed, features)
    published = batch.publish(batch.summarize(prepared), prepared, run_folder(spark, "reports"), jdbc_url)
    return spark.read.parquet(published.profile_copy).select("short_name", "start_hour", "counts")
