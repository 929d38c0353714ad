"""Active stations and distinct trips per zone for any range of months.

Distinct trips of two months do not add up, as a trip can be delivered again in a
later month. So what is kept of each archive and start station is a sketch of its
ride ids (HyperLogLog, under 16 KB however many trips): sketches merge without
counting anything twice. Each archive is read once and saved in its own partition; a
range of months is answered from the sketches alone. Zones are looked up when a
range is answered, so the answer follows the station feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.joins import bounded_broadcast, materialize
from spokewise.operators.trips import archive_yyyymm
from spokewise.session import path_exists

#: 2 ** 14 registers: a standard error of 0.8%, so 5% is six times that.
SKETCH_SIZE = 14
SCHEMA = "start_station_id string, trips binary, archive string"


class ActivitySummary:
    """Sketches of the trips of each archive and start station under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/station_trip_sketches"

    def sketches(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def add(self, trips: DataFrame) -> None:
        """Sum up the archives of ``trips`` that are new; archives without a month are left out."""
        known = bounded_broadcast(self.sketches().select("archive").distinct())
        new = trips.where(archive_yyyymm(F.col("archive")).isNotNull()).join(known, "archive", "left_anti")
        (new.groupBy("archive", "start_station_id").agg(F.hll_sketch_agg("ride_id", SKETCH_SIZE).alias("trips"))
         .repartition("archive").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("archive").parquet(self.path))

    def ranges(self, station_zones: DataFrame) -> DataFrame:
        """``ntacode, first_month, last_month, stations_estimate, trips_estimate`` for every range of months.

        ``station_zones`` has ``short_name, ntacode``.
        """
        zones = bounded_broadcast(station_zones.where("ntacode is not null").select("short_name", "ntacode").distinct())
        month = archive_yyyymm(F.col("archive")).cast("string")
        rows = self.sketches().withColumn("month", month)
        months = materialize(rows.select("month").distinct())
        by_zone = materialize(rows.join(zones, rows["start_station_id"] == zones["short_name"]).groupBy("ntacode", "month").agg(
            F.hll_union_agg("trips").alias("trips"), F.hll_sketch_agg("short_name", SKETCH_SIZE).alias("stations")))
        spans = bounded_broadcast(months.select(F.col("month").alias("first_month")).join(
            months.select(F.col("month").alias("last_month")), F.col("first_month") <= F.col("last_month")))
        return by_zone.join(spans, F.col("month").between(F.col("first_month"), F.col("last_month"))).groupBy(
            "ntacode", "first_month", "last_month").agg(
            F.hll_sketch_estimate(F.hll_union_agg("stations")).cast("double").alias("stations_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("trips")).cast("double").alias("trips_estimate"))
