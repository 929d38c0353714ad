"""Station and zone jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import ranking as rk
from spokewise.operators import spatial as sp
from spokewise.operators import stations as st
from spokewise.sources import zones as zn
from spokewise.sources.tables import TableSet


def station_zones(tables: TableSet) -> DataFrame:
    stations = st.current_stations(tables.station_feed())
    return sp.spatial_join(stations, zn.geojson_zone_scan(tables.zones()))


def station_feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current stations: ids, name, legacy id and coordinates as stored."""
    return st.station_feed_scan(TableSet(spark, tables_dir).station_feed())


def station_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct short names of the current stations."""
    return st.station_keys(st.current_stations(TableSet(spark, tables_dir).station_feed()))


def station_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stations with a WGS84 point geometry."""
    return st.station_points(st.current_stations(TableSet(spark, tables_dir).station_feed()))


def legacy_station_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old numeric station ids to today's station id and short name."""
    return st.legacy_station_map(TableSet(spark, tables_dir).station_feed())


def geojson_zone_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone features with cleaned property names and MultiPolygon coordinates."""
    return zn.geojson_zone_scan(TableSet(spark, tables_dir).zones())


def spatial_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current station with every zone its point intersects."""
    return station_zones(TableSet(spark, tables_dir))


def stations_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct current stations per zone, with or without trips."""
    return rk.stations_per_zone(station_zones(TableSet(spark, tables_dir)))


def approx_stations_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct stations per zone (HyperLogLog++, 1% deviation)."""
    return rk.approx_stations_per_zone(station_zones(TableSet(spark, tables_dir)))


def edge_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that intersect two or more zones."""
    return rk.edge_stations(station_zones(TableSet(spark, tables_dir)))


def unzoned_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that lie in no zone."""
    return rk.unzoned_stations(station_zones(TableSet(spark, tables_dir)))
