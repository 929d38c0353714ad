"""An hourly profile kept up to date one archive at a time.

Merging trips reads those of new archives once and saves partial counts: per
archive, station id and hour of day the trip count and the first and last start
time. The state table is partitioned by archive and written with dynamic partition
overwrite, so merging an archive again replaces its partition instead of adding to
it, and an archive that arrives late for a month already merged still counts. The
state covers every station id; the current stations are picked when the profile is
built, so it follows the station feed as stations open and close. The profile comes
from the summed state, at most 24 rows per station and archive, never from the
trips: an archive that fills hours between a station's earlier and later trips
widens its span, and the zero hours follow from the merged first and last times.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators import timeseries as ts
from spokewise.operators.joins import bounded_broadcast
from spokewise.operators.trips import archive_yyyymm
from spokewise.session import path_exists

STATE_SCHEMA = ("short_name string, slot int, n bigint, lo timestamp_ntz, hi timestamp_ntz, "
                "archive string")


def archive_month(archive_col: str = "archive") -> Column:
    """The archive month as YYYYMM; 0 for archives whose name has none."""
    return F.coalesce(archive_yyyymm(F.col(archive_col)), F.lit(0))


class HourlyProfileState:
    """Partial counts per archive under ``folder``; the profile is derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/hourly_profile_state"

    def archives(self) -> DataFrame:
        """The archives merged so far."""
        return self.state().select("archive").distinct()

    def months(self) -> list[int]:
        """The months of the archives merged so far."""
        return sorted(row.month for row in self.archives().select(archive_month().alias("month")).distinct().collect())

    def merge(self, trips: DataFrame, again: Collection[int] = ()) -> None:
        """Merge the archives of ``trips`` that are new, and those of the months ``again``."""
        done = bounded_broadcast(self.archives().where(~archive_month().isin(list(again))))
        new = trips.where(F.col("start_station_id").isNotNull()).join(done, "archive", "left_anti").select(
            F.col("start_station_id").alias("short_name"), F.col("started_at").alias("ts"), "archive")
        (ts.slot_counts(new, ["archive", "short_name"], F.hour("ts").cast("int"))
         .repartition("archive").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("archive").parquet(self.path))

    def state(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(self.path)

    def profile(self, keys: DataFrame) -> DataFrame:
        """The hourly profile of the stations in ``keys``."""
        known = self.state().join(bounded_broadcast(keys), "short_name", "left_semi")
        prof = ts.expand_slots(ts.merge_slot_counts(known, ["short_name"]), ["short_name"], 24)
        return prof.select("short_name", F.col("slot").cast("int").alias("start_hour"), "counts")

    def publish(self, keys: DataFrame, out_path: str) -> DataFrame:
        """Write the current profile as the serving table copy and read it back."""
        self.profile(keys).write.mode("overwrite").parquet(out_path)
        return self.spark.read.parquet(out_path)
