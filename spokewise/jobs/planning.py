"""Jobs for planning the network: flows, neighbours, the fleet and routes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokewise.jobs.profiles import current_keys, hourly_profile, matched_starts
from spokewise.jobs.stations import station_zones
from spokewise.operators import fleet
from spokewise.operators import forecast as fc
from spokewise.operators import nearest as nr
from spokewise.operators import reach
from spokewise.operators import station_types as sy
from spokewise.operators import trips as tr
from spokewise.operators.joins import materialize
from spokewise.operators.zone_flows import zone_flows
from spokewise.operators.zone_map import simplified_zones
from spokewise.plans import station_history as sh
from spokewise.plans.trip_map import TripMap
from spokewise.plans.zone_activity import ActivitySummary
from spokewise.session import run_folder
from spokewise.sinks.reports import write_zone_geojson
from spokewise.sources.tables import TableSet
from spokewise.sources.zones import geojson_zone_scan, zone_features


def zone_trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips from each zone to each other one, by the trips' own coordinates."""
    tables = TableSet(spark, tables_dir)
    return zone_flows(tables.rides(), geojson_zone_scan(tables.zones()))


def nearest_stations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The nearest other stations of every current station, for when it is empty or full."""
    feed = TableSet(spark, tables_dir).station_feed()
    history = sh.station_history(sh.snapshot_members(feed), sh.snapshot_times(feed))
    return nr.nearest_stations(history.where("valid_to is null"), k)


def bikes_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes out at once per start zone and quarter hour, to size the fleet."""
    tables = TableSet(spark, tables_dir)
    return fleet.bikes_under_way(tr.dedupe_trips(tables.rides()), station_zones(tables))


def station_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fastest way from each station to each other one, changing bikes at most twice."""
    tables = TableSet(spark, tables_dir)
    return reach.station_reach(tr.trip_times(tables.rides(), current_keys(tables)))


def moved_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where bikes were moved without a trip, from old-layout trips, which name the bike."""
    return fleet.moved_bikes(TableSet(spark, tables_dir).rides_legacy())


def station_daily_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes and free docks each station needs at midnight to get through the day."""
    tables = TableSet(spark, tables_dir)
    return fleet.daily_stock(tr.dedupe_trips(tables.rides()), current_keys(tables))


def trips_with_past_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with their start station as the feed described it around that time."""
    tables = TableSet(spark, tables_dir)
    return sh.trips_with_past_stations(tables.rides(), tables.station_feed())


def zone_activity_any_range(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Active stations and distinct trips per zone for every range of months.

    The sketches stay in ``state_dir``, so that a later run reads new archives only.
    """
    tables = TableSet(spark, tables_dir)
    summary = ActivitySummary(spark, state_dir or run_folder(spark, "zone_activity"))
    summary.add(tables.rides())
    return summary.ranges(station_zones(tables))


def trips_in_box(spark: SparkSession, tables_dir: str, west: float = -74.00, south: float = 40.70, east: float = -73.95,
                 north: float = 40.75, state_dir: str | None = None) -> DataFrame:
    """The trips that start in a map window; with ``state_dir`` the map is stored once for all windows."""
    trip_map = TripMap(spark, state_dir or run_folder(spark, "trip_map"))
    trip_map.store(TableSet(spark, tables_dir).rides())
    return trip_map.window(west, south, east, north)


def station_demand_forecast(spark: SparkSession, tables_dir: str, month: str = "2023-01", report_dir: str | None = None) -> DataFrame:
    """Trips to expect per station and hour of day in a month, learned from the months before.

    If the month's trips are known already, the errors of this forecast and of two plain
    ones are written to ``report_dir`` as JSON.
    """
    start = date.fromisoformat(f"{month}-01")
    tables = TableSet(spark, tables_dir)
    matched = matched_starts(tables)
    forecast = materialize(fc.demand_forecast(matched, current_keys(tables), start))
    folder = report_dir or run_folder(spark, "station_demand_forecast")
    fc.forecast_errors(forecast, matched, start).write.mode("append").json(f"{folder}/errors")
    return forecast


def station_types(spark: SparkSession, tables_dir: str, groups: int = 6) -> DataFrame:
    """Stations grouped by the shape of their day."""
    return sy.station_types(hourly_profile(spark, tables_dir), groups)


def zone_map_simplified(spark: SparkSession, tables_dir: str, tolerance: float = 0.0005, report_dir: str | None = None) -> DataFrame:
    """The zone map with fewer border points, also written to ``report_dir`` as GeoJSON Features."""
    zones = materialize(simplified_zones(zone_features(TableSet(spark, tables_dir).zones()), tolerance))
    write_zone_geojson(zones, f"{report_dir or run_folder(spark, 'zone_map_simplified')}/zones")
    return zones.select(zones["properties"]["ntacode"].alias("ntacode"), "coordinates")
