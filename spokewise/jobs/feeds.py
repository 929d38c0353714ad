"""Station feed history jobs over a folder of tables.

With a ``state_dir`` new snapshots are merged into what earlier runs saved
there, so the feed table needs to hold new documents only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.plans import station_history as sh
from spokewise.session import run_folder
from spokewise.sinks.versions import VersionedTable
from spokewise.sources.tables import TableSet


def _all_snapshots(spark: SparkSession, feed: DataFrame, folder: str) -> DataFrame:
    """The times of all snapshots of this and earlier runs, saved and read back."""
    table, times = VersionedTable(spark, f"{folder}/snapshots"), sh.snapshot_times(feed)
    saved = table.current()
    return table.replace(times if saved is None else times.union(saved).distinct())


def refresh_stations(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every station ever listed, upserted from all snapshots into a saved table."""
    folder, feed = state_dir or run_folder(spark, "refresh_stations"), TableSet(spark, tables_dir).station_feed()
    newest = _all_snapshots(spark, feed, folder).agg(F.max("last_updated")).first()[0]
    table = VersionedTable(spark, f"{folder}/stations")
    return table.replace(sh.merge_snapshots(feed, table.current(), newest))


def station_history(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Versioned station history, one row per unchanged stretch, saved and read back."""
    folder, feed = state_dir or run_folder(spark, "station_history"), TableSet(spark, tables_dir).station_feed()
    times = _all_snapshots(spark, feed, folder)
    listed = VersionedTable(spark, f"{folder}/snapshot_stations")
    members, saved = sh.snapshot_members(feed), listed.current()
    if saved is not None:
        members = sh.greatest_members(members.unionByName(saved))
    return VersionedTable(spark, f"{folder}/station_history").replace(sh.station_history(listed.replace(members), times))
