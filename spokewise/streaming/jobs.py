"""Structured Streaming versions of the counting and landing jobs.

Trips arrive as Parquet files in a landing folder and archives as ZIP files
in another. Every stream keeps its progress and aggregation state in a
checkpoint folder, and its sink is a ``foreachBatch`` that writes each
micro-batch idempotently (a replayed batch overwrites its own output), so a
restart after a stop neither loses nor double counts a trip.

No watermark is set: trips may arrive months after they started, and none
may be dropped as late, so the aggregation state keeps one row per station
and hour (or per station). The RocksDB state store holds it on local disk
rather than in executor memory.

Trips of every station id are counted; the current stations are picked when a
table is read or served, so a station that joins the feed between two runs brings
its earlier trips along. The serving tables derived from the counts (the
zero-filled hourly profile, the ranking) are small, a bounded number of rows per
station, and a new version of them follows each micro-batch; readers see the last
complete one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.time import hour_bucket
from spokewise.operators import ranking as rk
from spokewise.operators import timeseries as ts
from spokewise.operators.joins import bounded_broadcast
from spokewise.plans import ingest
from spokewise.sinks.versions import VersionedTable
from spokewise.streaming.tables import UpsertTable

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless another provider is configured."""
    current = spark.conf.get(STATE_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def read_trip_stream(spark: SparkSession, landing: str, schema, files_per_trigger: int = 1000) -> DataFrame:
    """Trips from Parquet files as they land, ``files_per_trigger`` per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))


def read_archive_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1000) -> DataFrame:
    """ZIP archives as they land, oldest modification time first.

    ``path`` is the file name, the archive's identity across re-uploads.
    """
    raw = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
           .option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true")
           .option("maxFilesPerTrigger", files_per_trigger).load(landing))
    return raw.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("path"),
                      F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                      "length", "content")


@dataclass
class StreamRun:
    query: StreamingQuery
    #: What the stream serves, as of now.
    result: Callable[[], DataFrame]


def _start(df: DataFrame, sink, checkpoint: str, once: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _starts(trips: DataFrame) -> DataFrame:
    """Trips with a start station id, current or not."""
    return trips.where(F.col("start_station_id").isNotNull()).select(
        F.col("start_station_id").alias("short_name"), F.col("started_at").alias("ts"))


def _current(counts: DataFrame, keys: DataFrame) -> DataFrame:
    return counts.join(bounded_broadcast(keys), "short_name", "left_semi")


def hourly_series_stream(trips: DataFrame, keys: DataFrame, folder: str, checkpoint: str,
                         once: bool = True) -> StreamRun:
    """Running trip counts per current station and clock hour."""
    spark = trips.sparkSession
    use_rocksdb_state(spark)
    counts = _starts(trips).groupBy("short_name", hour_bucket("ts").alias("bucket")).agg(F.count(F.lit(1)).alias("counts"))
    table = UpsertTable(spark, f"{folder}/hourly_counts", ["short_name", "bucket"],
                        "short_name string, bucket timestamp_ntz, counts bigint")
    return StreamRun(_start(counts, table.write_batch, checkpoint, once), lambda: _current(table.current(), keys))


def hourly_profile_stream(trips: DataFrame, keys: DataFrame, folder: str, checkpoint: str,
                          once: bool = True) -> StreamRun:
    """The zero-filled hourly profile, served anew after every micro-batch."""
    spark = trips.sparkSession
    use_rocksdb_state(spark)
    parts = ts.slot_counts(_starts(trips), ["short_name"], F.hour("ts").cast("int"))
    table = UpsertTable(spark, f"{folder}/hour_slot_counts", ["short_name", "slot"],
                        "short_name string, slot int, n bigint, lo timestamp_ntz, hi timestamp_ntz")
    serving = VersionedTable(spark, f"{folder}/summary_hourly")

    def publish() -> DataFrame:
        return serving.replace(profile_from_slots(_current(table.current(), keys)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
        publish()

    # The stations may have changed although no trip arrived.
    return StreamRun(_start(parts, sink, checkpoint, once), publish)


def profile_from_slots(slots: DataFrame) -> DataFrame:
    prof = ts.expand_slots(slots, ["short_name"], 24)
    return prof.select("short_name", F.col("slot").cast("int").alias("start_hour"), "counts")


def station_counts_stream(trips: DataFrame, keys: DataFrame, station_zones: DataFrame,
                          folder: str, checkpoint: str, ranked: bool, once: bool = True) -> StreamRun:
    """Running trips per zone and current start station, or the zone ranking they give,
    served anew after every micro-batch.

    ``station_zones`` is fixed for the run.
    """
    spark = trips.sparkSession
    use_rocksdb_state(spark)
    counts = _starts(trips).groupBy("short_name").agg(F.count(F.lit(1)).alias("trips"))
    table = UpsertTable(spark, f"{folder}/station_counts", ["short_name"], "short_name string, trips bigint")
    serving = VersionedTable(spark, f"{folder}/{'station_ranking' if ranked else 'zone_station_trips'}")

    def publish() -> DataFrame:
        zone_counts = rk.trips_per_zone_station(_current(table.current(), keys), station_zones)
        return serving.replace(rk.join_zone_size(rk.rank_stations(zone_counts), rk.stations_per_zone(station_zones))
                               if ranked else zone_counts)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
        publish()

    return StreamRun(_start(counts, sink, checkpoint, once), publish)


def quiet_stations_stream(trips: DataFrame, keys: DataFrame, folder: str, checkpoint: str, hours: int = 24,
                          once: bool = True) -> StreamRun:
    """Stretches of more than ``hours`` (24 or more) without a trip, reported anew after every micro-batch.

    The first and last trip of each station and day are kept: trips a day or more
    apart never lie within one day, so every stretch runs from the last trip of one
    day to the first of another. A late trip only moves these times, and so splits
    or ends the stretch it falls into.
    """
    if hours < 24:
        raise ValueError("stretches under 24 hours can lie within one day")
    spark = trips.sparkSession
    use_rocksdb_state(spark)
    days = trips.groupBy(F.col("start_station_id").alias("short_name"), F.to_date("started_at").alias("day")).agg(
        F.min("started_at").alias("lo"), F.max("started_at").alias("hi"))
    table = UpsertTable(spark, f"{folder}/station_days", ["short_name", "day"],
                        "short_name string, day date, lo timestamp_ntz, hi timestamp_ntz")
    reports = VersionedTable(spark, f"{folder}/quiet_stations")

    def publish() -> DataFrame:
        return reports.replace(quiet_stretches(table.current(), keys, hours))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
        publish()

    return StreamRun(_start(days, sink, checkpoint, once), publish)


def quiet_stretches(days: DataFrame, keys: DataFrame, hours: int) -> DataFrame:
    """``short_name, quiet_from, quiet_until``; null for a stretch that lasts, both null without any trip.

    ``days`` has the first and last trip (``lo, hi``) of each station id and day. The
    newest trip of all, of whatever station, is the present.
    """
    present = days.agg(F.max("hi")).first()[0]
    following = F.lead("lo").over(Window.partitionBy("short_name").orderBy("day"))
    known = _current(days, keys).withColumn("next", following)
    long = F.coalesce("next", F.lit(present).cast("timestamp_ntz")) - F.col("hi") > F.make_dt_interval(hours=F.lit(hours))
    silent = keys.join(days.select("short_name").distinct(), "short_name", "left_anti").select(
        "short_name", *(F.lit(None).cast("timestamp_ntz").alias(name) for name in ("quiet_from", "quiet_until")))
    return known.where(long).select("short_name", F.col("hi").alias("quiet_from"), F.col("next").alias("quiet_until")).union(silent)


def archive_ingest_stream(archives: DataFrame, folder: str, checkpoint: str,
                          once: bool = True, spread: bool = False) -> StreamingQuery:
    """Land archives as they arrive into the landing folder of :mod:`plans.ingest`.

    Each micro-batch lands the newest readable version of each path it holds unless a
    version at least as new is already landed; a later upload of a path
    replaces the rows of the earlier one, unreadable files are logged as
    failed, and old-layout rows go to the legacy trips table.
    """
    spark = archives.sparkSession
    no_log = spark.createDataFrame([], ingest.LOG_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ingest.land_archives(batch, no_log, folder, spread=spread, latest_readable=True)

    writer = (archives.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
