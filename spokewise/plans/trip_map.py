"""Trips stored for map windows.

Trips are laid out along a Z-order curve of their start points, so each file holds a
small part of the map. A table beside them says which part: the least and greatest
coordinates of each file. A map window then reads only the files that it meets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.session import path_exists

#: Trips in a file, so that a file stays small beside the whole map.
FILE_TRIPS = 1_000_000
LEAST_FILES = 64
#: Each turn spreads the bits of a 16-bit number further apart.
SPREAD = ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555))


def curve_place(lng: Column, lat: Column) -> Column:
    """The place of a point on a Z-order curve over steps of 1/1000 degree."""
    def spread(value: Column) -> Column:
        start = F.floor(value * 1000).bitwiseAND(F.lit(0xFFFF))
        return reduce(lambda x, turn: x.bitwiseOR(F.shiftleft(x, turn[0])).bitwiseAND(F.lit(turn[1])), SPREAD, start)

    return spread(lng).bitwiseOR(F.shiftleft(spread(lat), 1))


class TripMap:
    """Trips under ``folder``, stored once and read by map window."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.trips_path, self.files_path = (f"{folder.rstrip('/')}/{name}" for name in ("trips", "files"))

    def store(self, trips: DataFrame) -> None:
        """Lay out ``trips``; a folder that holds a whole map already stays as it is."""
        if path_exists(self.spark, f"{self.files_path}/_SUCCESS"):
            return
        files = max(LEAST_FILES, trips.count() // FILE_TRIPS)
        place = curve_place(F.col("start_lng"), F.col("start_lat"))
        # Equal places can be shared by many trips; the id lets them be split.
        trips.repartitionByRange(files, place, F.col("ride_id")).write.mode("overwrite").parquet(self.trips_path)
        limits = [f(c).alias(f"{f.__name__}_{c}") for c in ("start_lng", "start_lat") for f in (F.min, F.max)]
        self.spark.read.parquet(self.trips_path).groupBy(F.input_file_name().alias("file")).agg(*limits).write.mode(
            "overwrite").parquet(self.files_path)

    def files_in(self, west: float, south: float, east: float, north: float) -> list[str]:
        """The files that may hold trips of a window."""
        met = self.spark.read.parquet(self.files_path).where(
            (F.col("min_start_lng") <= east) & (F.col("max_start_lng") >= west)
            & (F.col("min_start_lat") <= north) & (F.col("max_start_lat") >= south))
        return [row.file for row in met.select("file").toLocalIterator()]

    def window(self, west: float, south: float, east: float, north: float) -> DataFrame:
        """The trips that start in a window, its borders included."""
        if west > east or south > north:
            raise ValueError(f"window {west}, {south}, {east}, {north} is reversed")
        schema, files = self.spark.read.parquet(self.trips_path).schema, self.files_in(west, south, east, north)
        if not files:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*files).where(
            F.col("start_lng").between(west, east) & F.col("start_lat").between(south, north))
