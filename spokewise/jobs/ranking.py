"""Trip-to-station matching, zone counts and ranking jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.jobs.profiles import current_keys
from spokewise.jobs.stations import station_zones
from spokewise.operators import ranking as rk
from spokewise.operators import timeseries as ts
from spokewise.operators.joins import bounded_broadcast, materialize
from spokewise.sources.tables import TableSet
from spokewise.sources.zones import geojson_zone_scan


def zone_trip_counts(tables: TableSet, zones_df: DataFrame | None = None) -> DataFrame:
    matched = ts.matched_trips(tables.rides(), current_keys(tables))
    zones_df = station_zones(tables) if zones_df is None else zones_df
    return rk.trips_per_zone_station(rk.trips_per_station(matched), zones_df)


def zone_ranks(tables: TableSet) -> DataFrame:
    """join_zone_size rows: rank of each station in each zone with the zone size."""
    sz = station_zones(tables)
    counts = zone_trip_counts(tables, sz)
    return rk.join_zone_size(rk.rank_stations(counts), rk.stations_per_zone(sz))


def join_start_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its start station's current short name, or null."""
    tables = TableSet(spark, tables_dir)
    out = rk.join_start_station(tables.rides(), current_keys(tables))
    return out.select("ride_id", "started_at", "start_station_id", "start_short_name")


def join_stop_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its end station's current short name, or null."""
    tables = TableSet(spark, tables_dir)
    out = rk.join_start_station(tables.rides(), current_keys(tables),
                                key_col="end_station_id", out_col="stop_short_name")
    return out.select("ride_id", "ended_at", "end_station_id", "stop_short_name")


def join_trip_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with the zone(s) of its matched start station."""
    tables = TableSet(spark, tables_dir)
    out = rk.join_trip_zone(tables.rides(), current_keys(tables), station_zones(tables))
    return out.select("ride_id", "started_at", "start_short_name", "ntacode", "ntaname", "boroname")


def trips_per_zone_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per zone and start station."""
    return zone_trip_counts(TableSet(spark, tables_dir))


def rank_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of stations by trips within each zone."""
    return rk.rank_stations(zone_trip_counts(TableSet(spark, tables_dir)))


def join_zone_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ranks with the zone's station count."""
    return zone_ranks(TableSet(spark, tables_dir))


def ordered_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking in report order with its position."""
    return rk.ordered_ranking(zone_ranks(TableSet(spark, tables_dir)))


def ranked_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station-zone row with rank and zone size, null without trips or zone."""
    tables = TableSet(spark, tables_dir)
    sz = station_zones(tables)
    counts = zone_trip_counts(tables, sz)
    ranks = rk.join_zone_size(rk.rank_stations(counts), rk.stations_per_zone(sz))
    # Stored first, as its size is checked before the join.
    return rk.ranked_stations(sz, materialize(ranks))


def station_demand_by_zone_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per zone and hour of day, by the zone of the start station."""
    tables = TableSet(spark, tables_dir)
    hours = ts.slot_counts(ts.matched_trips(tables.rides(), current_keys(tables)), ["short_name"], F.hour("ts"))
    return rk.demand_by_zone_hour(hours, station_zones(tables), geojson_zone_scan(tables.zones()))


def active_stations_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct start stations with trips per zone."""
    return rk.active_stations_per_zone(zone_trip_counts(TableSet(spark, tables_dir)))


def approx_active_stations_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct start stations with trips per zone."""
    return rk.approx_active_stations_per_zone(zone_trip_counts(TableSet(spark, tables_dir)))


def approx_top_stations_per_zone(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k busiest start stations of each zone and their trips."""
    return rk.top_stations_per_zone(zone_trip_counts(TableSet(spark, tables_dir)), k)


def unmatched_station_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per start station code that no current station has, nulls included."""
    tables = TableSet(spark, tables_dir)
    per_code = (tables.rides().groupBy("start_station_id")
                .agg(F.count(F.lit(1)).alias("trips")))
    keys = bounded_broadcast(current_keys(tables))
    return per_code.join(keys, per_code["start_station_id"] == keys["short_name"], "left_anti")
