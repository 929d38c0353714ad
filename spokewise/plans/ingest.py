"""Landing raw trip archives as Parquet tables, once per archive version.

The landing folder holds Parquet tables:

* ``trips``         current-layout trips, partitioned by ``run`` and ``archive`` (the path)
* ``legacy_trips``  old-layout trips, partitioned alike
* ``quarantine``    lines whose start or end time is empty or does not parse
* ``load_log``      one row per load attempt: committed or failed

An archive version (path, modification_time) counts as loaded when the log
has a committed row for the path whose version (or, for rows without one,
whose finish time) is at or after the modification time.

Every run writes under its own ``run`` and appends its log rows last. Readers
take the rows of an archive's newest committed run only. So a corrected upload
replaces all rows of the earlier one, even if it has none of some kind, and what
a stopped run left behind is never read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.joins import bounded_broadcast, materialize
from spokewise.operators.ordering import with_position
from spokewise.session import path_exists, remove_folder
from spokewise.sources import archives as ar
from spokewise.sources import trip_csv as tc

LOG_SCHEMA = ("load_id bigint, archive string, started_at timestamp_ntz, "
              "finished_at timestamp_ntz, status string, version timestamp_ntz, run string")
TRIP_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in tc.TRIP_COLUMNS)
LEGACY_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in tc.LEGACY_COLUMNS)
QUARANTINE_SCHEMA = "member string, row_number bigint, fields map<string,string>, reason string"


class LandingFolder:
    """Paths and readers of the landing tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def read(self, table: str, schema: str) -> DataFrame:
        """A landing table with a fixed schema, empty if nothing was written yet."""
        if path_exists(self.spark, self.path(table)):
            return self.spark.read.schema(schema).parquet(self.path(table))
        return self.spark.createDataFrame([], schema)

    def load_log(self) -> DataFrame:
        return self.read("load_log", LOG_SCHEMA)

    def trips(self, run: str | None = None) -> DataFrame:
        return self._current("trips", TRIP_SCHEMA, run)

    def legacy_trips(self) -> DataFrame:
        return self._current("legacy_trips", LEGACY_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._current("quarantine", QUARANTINE_SCHEMA)

    def _current(self, table: str, schema: str, run: str | None = None) -> DataFrame:
        """Rows of each archive's newest committed run; only those of ``run`` if given."""
        newest = F.max(F.struct("version", "load_id", "run")).alias("newest")
        valid = (self.load_log().where("status = 'committed'").groupBy("archive").agg(newest)
                 .select("archive", "newest.run"))
        if run is not None:
            valid = valid.where(F.col("run") == run)
        rows = self.read(table, f"{schema}, run string, archive string")
        return rows.join(bounded_broadcast(valid), ["run", "archive"], "left_semi").drop("run")


def _with_version(log: DataFrame) -> DataFrame:
    missing = {name: F.lit(None).cast(kind) for name, kind in (("version", "timestamp_ntz"), ("run", "string"))
               if name not in log.columns}
    return log.withColumns(missing).select("load_id", "archive", "started_at", "finished_at", "status",
                                           "version", "run")


def pending_archives(archives: DataFrame, load_log: DataFrame, every_version: bool = False) -> DataFrame:
    """``path, modification_time, length`` of newest uploads not yet loaded.

    With ``every_version`` all uploads newer than what is loaded are listed.
    """
    listed = (archives.select("path", "modification_time", "length").distinct() if every_version
              else ar.latest_versions(archives))
    done = (_with_version(load_log)
            .where((F.col("status") == "committed") & F.col("finished_at").isNotNull())
            .groupBy(F.col("archive").alias("_done_path"))
            .agg(F.max(F.coalesce("version", "finished_at")).alias("_done_at")))
    cond = ((listed["path"] == done["_done_path"])
            & (done["_done_at"] >= listed["modification_time"]))
    return listed.join(done, cond, "left_anti")


@dataclass
class IngestResult:
    landed: DataFrame
    log_rows: DataFrame


def land_archives(archives: DataFrame, load_log: DataFrame, folder: str,
                  now: datetime | None = None, spread: bool = False,
                  latest_readable: bool = False) -> IngestResult:
    """Land the newest unloaded upload of every path; return what was landed.

    With ``latest_readable`` an upload that cannot be read gives way to the
    newest one before it that can. ``spread`` is passed to
    :func:`sources.archives.zip_trip_scan`.
    """
    spark = archives.sparkSession
    store = LandingFolder(spark, folder)
    started = now or datetime.now()
    run = f"run-{uuid.uuid4().hex}"
    log = _with_version(load_log).unionByName(store.load_log())
    pending = materialize(pending_archives(archives, log, latest_readable))
    version = ["path", "modification_time"]
    to_read = archives.join(bounded_broadcast(pending.select(*version)), version, "left_semi")

    # Archives are unpacked once; the tables below all read the unpacked lines.
    staging = f"{store.path('staging')}/{run}"
    ar.zip_trip_scan(to_read, spread).write.parquet(staging)
    raw = spark.read.schema(ar.RAW_SCHEMA).parquet(staging)
    problems = ar.unreadable_archives(raw).select(*version).distinct()
    readable = pending.select(*version).join(problems, version, "left_anti")
    chosen = materialize(readable.groupBy("path").agg(F.max("modification_time").alias("modification_time")))

    def save(rows: DataFrame, table: str) -> None:
        (rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run", "archive")
         .parquet(store.path(table)))

    lines = ar.records(raw).join(bounded_broadcast(chosen), version, "left_semi")
    fields = F.col("fields")
    current = lines.where(tc.is_current_layout(fields)).select(
        *tc.current_trips(fields), F.col("path").alias("archive"), "member", "row_number", "fields")
    good = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    save(current.where(good).drop("member", "row_number", "fields"), "trips")
    save(current.where(~good).select(
        "archive", "member", "row_number", "fields",
        F.when(F.col("started_at").isNull(), F.lit("start time empty or unparseable"))
        .otherwise(F.lit("end time empty or unparseable")).alias("reason")), "quarantine")
    save(lines.where(tc.is_legacy_layout(fields)).select(
        *tc.legacy_trips(fields), F.col("path").alias("archive")), "legacy_trips")

    finished = datetime.now() if now is None else now
    tried = problems.withColumn("status", F.lit("failed")).unionByName(
        chosen.withColumn("status", F.lit("committed")))
    attempts = tried.select(F.col("path").alias("archive"),
                            F.lit(started).cast("timestamp_ntz").alias("started_at"),
                            F.lit(finished).cast("timestamp_ntz").alias("finished_at"), "status",
                            F.col("modification_time").alias("version"), F.lit(run).alias("run"))
    first_id = (log.agg(F.max("load_id")).first()[0] or 0)
    numbered = with_position(attempts, [F.asc("archive"), F.asc("version")], "n")
    numbered.select((F.lit(first_id) + F.col("n")).alias("load_id"), "archive", "started_at", "finished_at",
                    "status", "version", "run").write.mode("append").parquet(store.path("load_log"))
    remove_folder(spark, staging)
    return IngestResult(store.trips(run), store.load_log().where(F.col("run") == run))
