"""Station tables built from every feed snapshot.

* :func:`merge_snapshots` upserts snapshots into a station table that keeps
  retired stations: attributes from the newest snapshot listing a station,
  first and last time seen, and whether the newest snapshot lists it.
* :func:`station_history` keeps one row per station and unchanged stretch of
  its attributes (a type-2 history), from consecutive snapshots.

Both are set-based: merging snapshots one at a time, oldest first, gives the
same table as merging them all at once, and merging a snapshot twice changes
nothing, because every field is a maximum or minimum over the snapshots seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.joins import bounded_broadcast
from spokewise.operators.ordering import with_position

ATTRIBUTES = ["short_name", "name", "lon", "lat", "capacity"]
TABLE_COLUMNS = ["station_id", *ATTRIBUTES, "first_seen", "last_seen", "active"]


def snapshot_members(feed: DataFrame) -> DataFrame:
    """One row per station and snapshot (``last_updated``) listing it."""
    elements = feed.select("last_updated", F.explode("data.stations").alias("s"))
    return greatest_members(elements.select("last_updated", "s.station_id", *[f"s.{a}" for a in ATTRIBUTES]))


def greatest_members(rows: DataFrame) -> DataFrame:
    """One row per station and snapshot: the greatest attributes listed."""
    return (rows.groupBy("last_updated", "station_id").agg(F.max(F.struct(*ATTRIBUTES)).alias("a"))
            .select("station_id", "last_updated", *[F.col(f"a.{a}").alias(a) for a in ATTRIBUTES]))


def snapshot_times(feed: DataFrame) -> DataFrame:
    """Every snapshot's ``last_updated``, those without stations included."""
    return feed.where(F.col("last_updated").isNotNull()).select("last_updated").distinct()


def merge_snapshots(feed: DataFrame, table: DataFrame | None = None, newest: int | None = None) -> DataFrame:
    """Upsert the snapshots of ``feed`` into ``table`` (None for a new table).

    ``newest`` is the newest snapshot merged before, as ``table`` cannot tell of
    one without stations.
    """
    members = snapshot_members(feed).select(
        "station_id", F.col("last_updated").alias("first_seen"),
        F.col("last_updated").alias("last_seen"), *ATTRIBUTES)
    if table is not None:
        members = members.unionByName(table.select("station_id", "first_seen", "last_seen",
                                                   *ATTRIBUTES))
    newest_attrs = F.max(F.struct("last_seen", *ATTRIBUTES))
    merged = (members.groupBy("station_id")
              .agg(newest_attrs.alias("a"), F.min("first_seen").alias("first_seen"),
                   F.max("last_seen").alias("last_seen"))
              .select("station_id", *[F.col(f"a.{a}").alias(a) for a in ATTRIBUTES],
                      "first_seen", "last_seen"))
    seen = [feed.agg(F.max("last_updated")).first()[0], newest]
    if table is not None:
        seen.append(table.agg(F.max("last_seen")).first()[0])
    latest = max((time for time in seen if time is not None), default=None)
    return merged.withColumn("active", F.col("last_seen") == F.lit(latest)).select(*TABLE_COLUMNS)


def station_history(members: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """``station_id, valid_from, valid_to`` and attributes per unchanged stretch.

    A stretch is a maximal run of consecutive snapshots listing the station
    with equal attributes; ``valid_to`` is the next snapshot after the run,
    null when the run reaches the newest snapshot. Leaving and returning
    starts a new stretch. ``members`` is what :func:`snapshot_members` returns and
    ``times`` what :func:`snapshot_times` does; without it, only snapshots with
    stations count.
    """
    snaps = with_position((members if times is None else times).select("last_updated").distinct(), [F.asc("last_updated")], "idx")
    snaps = bounded_broadcast(snaps)
    members = members.join(snaps, "last_updated", "inner")
    run = Window.partitionBy("station_id", *ATTRIBUTES).orderBy("idx")
    islands = members.withColumn("run", F.col("idx") - F.row_number().over(run))
    versions = (islands.groupBy("station_id", *ATTRIBUTES, "run")
                .agg(F.min("last_updated").alias("valid_from"), F.max("idx").alias("last_idx")))
    nxt = snaps.select((F.col("idx") - 1).alias("last_idx"), F.col("last_updated").alias("valid_to"))
    return (versions.join(nxt, "last_idx", "left")
            .select("station_id", "valid_from", "valid_to", *ATTRIBUTES))


def trips_with_past_stations(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Trips with their start station as the nearest snapshot that lists it describes it.

    Each snapshot of a station counts up to the middle of the time to its next
    one, that instant included, so a trip falls into exactly one of these spans.
    """
    fields = ["station_id", "name", "lon", "lat", "capacity"]
    elements = feed.select("last_updated", F.explode("data.stations").alias("s")).where("s.short_name is not null")
    listed = elements.groupBy(F.col("s.short_name").alias("short_name"), F.col("last_updated").alias("snapshot")).agg(
        F.max(F.struct(*(F.col(f"s.{name}").alias(name) for name in fields))).alias("s"))
    order = Window.partitionBy("short_name").orderBy("snapshot")

    def middle(other: Column) -> Column:
        seconds = ((F.col("snapshot") + other) / 2).cast("decimal(18,6)")
        return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)

    spans = bounded_broadcast(listed.withColumns({
        "after": middle(F.lag("snapshot").over(order)), "upto": middle(F.lead("snapshot").over(order))}))
    at = F.col("started_at")
    here = ((trips["start_station_id"] == spans["short_name"]) & (F.col("after").isNull() | (at > F.col("after")))
            & (F.col("upto").isNull() | (at <= F.col("upto"))))
    return trips.select("ride_id", "started_at", "start_station_id").join(spans, here, "left").select(
        "ride_id", "started_at", "start_station_id", "snapshot", "s.station_id", F.col("s.name").alias("station_name"),
        "s.lon", "s.lat", "s.capacity")
