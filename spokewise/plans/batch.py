"""The batch job: prepare, summarize, publish.

* prepare   landed trips, the current station feed and zone features become
            prepared trips (renamed, calendar parts, one load id) and the
            station-zone table (point-in-polygon join).
* summarize prepared trips and station zones become the hourly profile, zone
            sizes and the within-zone ranking.
* publish   ranking joined onto station zones; the hourly report, the ranking
            report and the ranked-station GeoJSON are written, and the serving
            table is replaced when a JDBC URL is given.

Each stage returns lazy DataFrames; publish writes the hourly profile once
as Parquet and derives every report from that copy, so the trips are scanned
once for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators import ranking as rk
from spokewise.operators import spatial as sp
from spokewise.operators import stations as st
from spokewise.operators import timeseries as ts
from spokewise.operators import trips as tr
from spokewise.operators.joins import materialize
from spokewise.sinks import reports
from spokewise.sinks.sql_table import write_summary_table
from spokewise.sources.zones import geojson_zone_scan

RANKED_PROPERTIES = ["station_id", "short_name", "name", "boroname", "ntaname", "ntacode",
                     "station_rank", "stations_count"]
PREPARED_COLUMNS = ["ride_id", "start_time", "stop_time", "start_station_id", "stop_station_id",
                    "start_hour", "start_day", "start_weekday", "stop_hour", "stop_day",
                    "stop_weekday", "uuid"]


@dataclass
class Prepared:
    trips: DataFrame
    stations: DataFrame
    zones: DataFrame
    station_zones: DataFrame
    batch_id: str


@dataclass
class Summary:
    hourly_profile: DataFrame
    zone_sizes: DataFrame
    zone_ranks: DataFrame


@dataclass
class Published:
    ranked_stations: DataFrame
    hourly_report: str
    ranking_report: str
    geojson_report: str
    profile_copy: str
    table_written: bool


def prepare(rides: DataFrame, feed: DataFrame, zone_features: DataFrame,
            batch_id: str | None = None) -> Prepared:
    batch_id = batch_id or tr.new_batch_id()
    trips = tr.prepared_trips(rides, batch_id)
    stations = st.current_stations(feed)
    zones = geojson_zone_scan(zone_features)
    return Prepared(trips, stations, zones, sp.spatial_join(stations, zones), batch_id)


def summarize(prepared: Prepared) -> Summary:
    """Hourly profile and ranking from one scan of the trips.

    Trips are counted once per station and hour of day (partial aggregation,
    at most 24 rows per station); the profile expands those counts and the
    ranking sums them per station, so the trips are read a single time.
    """
    keys = st.station_keys(prepared.stations)
    matched = ts.matched_trips(prepared.trips, keys, "start_station_id", "start_time")
    slots = materialize(ts.slot_counts(matched, ["short_name"], F.hour("ts")))
    profile = ts.expand_slots(slots, ["short_name"], 24).select(
        "short_name", F.col("slot").cast("int").alias("start_hour"), "counts")
    station_trips = slots.groupBy("short_name").agg(F.sum("n").alias("trips"))
    sizes = rk.stations_per_zone(prepared.station_zones)
    counts = rk.trips_per_zone_station(station_trips, prepared.station_zones)
    ranks = rk.join_zone_size(rk.rank_stations(counts), sizes)
    return Summary(profile, sizes, ranks)


def publish(summary: Summary, prepared: Prepared, out_dir: str,
            jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None,
            mode: str = reports.WRITE_MODE) -> Published:
    """Write every report under ``out_dir``; existing reports are replaced
    only with ``mode="overwrite"``."""
    out_dir = out_dir.rstrip("/")
    spark = prepared.trips.sparkSession
    profile_copy = f"{out_dir}/summary_hourly"
    summary.hourly_profile.write.mode(mode).parquet(profile_copy)
    profile = spark.read.parquet(profile_copy)

    ranks_copy = f"{out_dir}/zone_ranks"
    summary.zone_ranks.write.mode(mode).parquet(ranks_copy)
    ranks = spark.read.parquet(ranks_copy)

    paths = {name: f"{out_dir}/{name}" for name in
             ("df_summary_hourly", "df_station_ranking", "station_geo_ranked")}
    reports.write_hourly_report(profile, paths["df_summary_hourly"], mode)
    reports.write_ranking_report(ranks, paths["df_station_ranking"], mode)
    ranked = rk.ranked_stations(prepared.station_zones, ranks)
    reports.write_point_geojson(ranked, paths["station_geo_ranked"], RANKED_PROPERTIES, mode)
    written = write_summary_table(profile, jdbc_url, properties=jdbc_properties)
    return Published(ranked, paths["df_summary_hourly"], paths["df_station_ranking"],
                     paths["station_geo_ranked"], profile_copy, written)


def run_batch_job(rides: DataFrame, feed: DataFrame, zone_features: DataFrame, out_dir: str,
                  first: str = "2022-01", last: str = "2022-02", system: str = "main",
                  jdbc_url: str | None = None,
                  jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """The whole job for an inclusive range of archive months.

    Returns the serving table's rows (the hourly profile) as written.
    """
    trips = tr.month_range_scan(rides, first, last, system)
    prepared = prepare(trips, feed, zone_features)
    published = publish(summarize(prepared), prepared, out_dir, jdbc_url, jdbc_properties)
    return prepared.trips.sparkSession.read.parquet(published.profile_copy) \
        .select("short_name", "start_hour", F.col("counts").cast("bigint"))
