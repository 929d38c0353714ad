"""Access to a folder of landed Parquet tables.

A deployment keeps each table as ``{folder}/{name}.parquet``: trips in the
current layout (``rides``) and the old layout (``rides_legacy``), station
feed documents (``station_feed``), zone features (``zones``), raw archive
uploads (``trip_archives``), the archive load log (``load_log``) and logged
profile lookups (``lookups``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RIDES = "rides"
RIDES_LEGACY = "rides_legacy"
STATION_FEED = "station_feed"
ZONES = "zones"
TRIP_ARCHIVES = "trip_archives"
LOAD_LOG = "load_log"
LOOKUPS = "lookups"


class TableSet:
    """Reads named tables from one folder; every read is lazy."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def rides(self) -> DataFrame:
        return self.table(RIDES)

    def rides_legacy(self) -> DataFrame:
        return self.table(RIDES_LEGACY)

    def station_feed(self) -> DataFrame:
        return self.table(STATION_FEED)

    def zones(self) -> DataFrame:
        return self.table(ZONES)

    def trip_archives(self) -> DataFrame:
        return self.table(TRIP_ARCHIVES)

    def load_log(self) -> DataFrame:
        return self.table(LOAD_LOG)

    def lookups(self) -> DataFrame:
        return self.table(LOOKUPS)
