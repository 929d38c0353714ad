"""One row per trip over all archives, kept up to date without shuffling the past.

The history is stored in buckets by ride id. The trips of new archives are dealt to the
same buckets and joined there, so only they cross the network. Each merge writes a new
version, and a version counts once the list of its archives is written too; so a merge
that was stopped is never read, and the next one starts from the version before.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.joins import bounded_broadcast
from spokewise.operators.trips import archive_yyyymm
from spokewise.session import child_folders, path_exists


def _delivery(columns: list[str]) -> Column:
    """A trip behind its archive's month; the greatest one of a ride id counts, as in ``dedupe_trips``."""
    return F.struct(archive_yyyymm(F.col("archive")).alias("month"), F.struct(*columns).alias("trip"))


class TripHistory:
    """The deduplicated trips under ``folder``. Every trip needs a ride id.

    A new history has as many buckets as the session has shuffle partitions, for good.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.trips_path, self.archives_path = (f"{folder.rstrip('/')}/{name}" for name in ("trips", "archives"))
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _versions(self, path: str) -> list[int]:
        return sorted(int(name.removeprefix("version=")) for name in child_folders(self.spark, path) if name.startswith("version="))

    def _current(self) -> int | None:
        done = [n for n in self._versions(self.archives_path) if path_exists(self.spark, f"{self.archives_path}/version={n}/_SUCCESS")]
        return max(done, default=None)

    def trips(self) -> DataFrame | None:
        """The newest version, known to be in buckets; None before the first merge."""
        version = self._current()
        if version is None:
            return None
        path = f"{self.trips_path}/version={version}"
        buckets = self.spark.read.parquet(f"{self.archives_path}/version={version}").agg(F.max("buckets")).first()[0]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema)
        name = f"trip_history_{sha256(path.encode()).hexdigest()[:16]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                       f"CLUSTERED BY (ride_id) INTO {buckets} BUCKETS LOCATION '{path}'")
        return self.spark.table(name)

    def merged(self, trips: DataFrame) -> DataFrame:
        """The history with ``trips`` added: of each ride id the latest delivered version."""
        delivery, stored = _delivery(trips.columns), self.trips()
        latest = trips.groupBy("ride_id").agg(F.max(delivery).alias("new"))
        if stored is not None:
            held = stored.select("ride_id", delivery.alias("old"))
            latest = held.join(latest, "ride_id", "full").select(F.greatest("old", "new").alias("new"))
        return latest.select("new.trip.*")

    def merge(self, trips: DataFrame) -> DataFrame:
        """Add the archives that are not in the history yet and return it."""
        version, archives = self._current(), trips.select("archive").distinct()
        known = None
        if version is not None:
            known = self.spark.read.parquet(f"{self.archives_path}/version={version}")
            trips = trips.join(bounded_broadcast(known.select("archive")), "archive", "left_anti").select(*trips.columns)
            archives = archives.join(known, "archive", "left_anti")
            if archives.isEmpty():
                return self.trips()
            self.buckets = known.agg(F.max("buckets")).first()[0]
        number = max([0, *self._versions(self.trips_path), *self._versions(self.archives_path)]) + 1
        path = f"{self.trips_path}/version={number}"
        name = f"trip_history_{sha256(path.encode()).hexdigest()[:16]}"
        # The join, or the first deduplication, has dealt the rows to their buckets.
        self.merged(trips).write.bucketBy(self.buckets, "ride_id").option("path", path).saveAsTable(name)
        added = archives.withColumn("buckets", F.lit(self.buckets))
        (added if known is None else known.unionByName(added)).coalesce(1).write.parquet(f"{self.archives_path}/version={number}")
        return self.trips()
