"""Archive scanning and ingest jobs over a folder of tables.

The archive table packs many uploads into few Parquet files, so these jobs
spread the archives over tasks before unpacking them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans import ingest
from spokewise.session import run_folder
from spokewise.sources import archives as ar
from spokewise.sources import trip_csv as tc
from spokewise.sources.tables import TableSet


def zip_trip_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every readable archive, fields keyed by header."""
    raw = ar.zip_trip_scan(TableSet(spark, tables_dir).trip_archives(), spread=True)
    return ar.records(raw)


def unreadable_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that could not be read, by path and version."""
    return ar.unreadable_archives(ar.zip_trip_scan(TableSet(spark, tables_dir).trip_archives(),
                                                   spread=True))


def incremental_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Newest archive uploads that neither the load log nor ``state_dir`` shows as loaded."""
    tables = TableSet(spark, tables_dir)
    log = tables.load_log()
    if state_dir:
        log = log.unionByName(ingest.LandingFolder(spark, state_dir).load_log(), allowMissingColumns=True)
    return ingest.pending_archives(tables.trip_archives(), log)


def ingest_archives(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Land the unloaded archives; return the trips landed by this run.

    They go to ``state_dir``, so that a later run loads only what is new, or to
    a new folder.
    """
    tables = TableSet(spark, tables_dir)
    result = ingest.land_archives(tables.trip_archives(), tables.load_log(),
                                  state_dir or run_folder(spark, "ingest_archives"), spread=True)
    return result.landed


def csv_trip_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-layout trips read from the CSV files unpacked from the newest
    readable upload of each archive path."""
    archives = TableSet(spark, tables_dir).trip_archives()
    latest = ar.latest_versions(archives).select("path", "modification_time")
    newest = archives.join(latest, ["path", "modification_time"], "left_semi")
    folder = f"{run_folder(spark, 'csv_trip_scan')}/csv"
    # The file list is one row per archive member; old-layout files have no
    # started_at header, so the reader leaves their lines out.
    files = [r.file for r in ar.extract_csv_members(newest, folder, spread=True).collect()]
    if not files:
        raise FileNotFoundError("no CSV member in any readable archive")
    return tc.read_trip_csv(spark, files)
