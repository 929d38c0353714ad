"""Stations from the station information feed.

A feed document holds ``data.stations``, an array of station records. The
current feed is every document sharing the greatest ``last_updated``: one
snapshot may be split over several documents, and a document fetched twice
appears twice, so elements are de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATION_COLUMNS = ["station_id", "short_name", "name", "legacy_id", "lon", "lat"]
WGS84 = {"crs": "EPSG:4326"}


def snapshot_stations(feed: DataFrame) -> DataFrame:
    """One row per distinct station element of every document, with its snapshot."""
    return (feed.select("last_updated", F.explode("data.stations").alias("s"))
            .distinct()
            .select("last_updated", "s.*"))


def current_feed(feed: DataFrame) -> DataFrame:
    """The documents of the newest snapshot."""
    newest = feed.select(F.max("last_updated")).scalar()
    return feed.where(F.col("last_updated") == newest)


def current_stations(feed: DataFrame) -> DataFrame:
    """Distinct station elements of the newest snapshot, all their fields."""
    return (current_feed(feed)
            .select(F.explode("data.stations").alias("s"))
            .distinct()
            .select("s.*"))


def station_feed_scan(feed: DataFrame) -> DataFrame:
    """The current stations with the columns the jobs keep, values as stored."""
    return current_stations(feed).select(*STATION_COLUMNS)


def station_keys(stations: DataFrame) -> DataFrame:
    """Distinct non-null short names: joining trips to it never multiplies them."""
    return (stations.select("short_name")
            .where(F.col("short_name").isNotNull())
            .distinct())


def station_points(stations: DataFrame) -> DataFrame:
    """Stations with ``geometry`` = (lon, lat) as given, labelled EPSG:4326."""
    geometry = F.struct(F.col("lon").alias("lon"), F.col("lat").alias("lat"))
    return stations.select("station_id", "short_name", "name", "legacy_id",
                           geometry.alias("geometry", metadata=WGS84))


def legacy_station_map(feed: DataFrame) -> DataFrame:
    """Old numeric station ids mapped to today's station id and short name.

    Every all-digit ``legacy_id`` of any snapshot counts; the newest snapshot
    listing it supplies the station (ties broken by station id).
    """
    elements = snapshot_stations(feed).where(F.col("legacy_id").rlike(r"^[0-9]+$"))
    latest = F.max(F.struct("last_updated", "station_id", "short_name"))
    return (elements
            .select(F.col("legacy_id").try_cast("bigint").alias("legacy_id"),
                    "last_updated", "station_id", "short_name")
            .where(F.col("legacy_id").isNotNull())
            .groupBy("legacy_id")
            .agg(latest.alias("m"))
            .select("legacy_id", "m.station_id", "m.short_name"))
