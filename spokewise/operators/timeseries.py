"""Hourly demand: gap-filled series, hour-of-day and week-hour profiles.

A station's series runs over every clock hour from its first to its last
trip, both included, with 0 for empty hours. The profiles fold that series by
hour of day (or hour of week). They are computed without building the series:
trips are counted per station and hour slot with a partial (map-side)
aggregation, so even a station that starts a third of all trips leaves the
scan as at most 24 (or 168) rows per task. The slots that occur in a series
follow from its first bucket and its length alone: ``(slot(first) + i) % period``
for ``i`` below ``min(length, period)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.time import (HOURS_PER_WEEK, hour_bucket, hourly_buckets,
                                      hours_between, week_slot)
from spokewise.operators.joins import bounded_broadcast


def matched_trips(trips: DataFrame, keys: DataFrame, key_col: str = "start_station_id",
                  time_col: str = "started_at", extra: list[str] | None = None) -> DataFrame:
    """Trips whose ``key_col`` equals a current short name exactly.

    Returns ``short_name``, ``ts`` (and any ``extra`` columns). Null keys
    match nothing; repeated trips stay. ``keys`` must be distinct.
    """
    k = bounded_broadcast(keys.select(F.col("short_name").alias("_key")))
    cols = [F.col(key_col).alias("short_name"), F.col(time_col).alias("ts")]
    cols += [F.col(c) for c in (extra or [])]
    return (trips.join(k, trips[key_col] == k["_key"], "left_semi")
            .select(*cols))


def hourly_series(matched: DataFrame, key: str = "short_name",
                  count_col: str | None = None) -> DataFrame:
    """``key, bucket, counts`` for every hour of each key's span.

    ``count_col`` counts non-null values of that column instead of rows.
    """
    counted = F.count(count_col) if count_col else F.count(F.lit(1))
    counts = (matched.groupBy(key, hour_bucket("ts").alias("bucket"))
              .agg(counted.alias("n")))
    # Each non-empty hour emits itself and the empty hours up to the key's
    # next non-empty hour. A key's window holds at most one row per hour of
    # its span, however many trips it has, and the zero rows are generated
    # where they are emitted: the gap-filled series is never joined.
    one_hour = F.expr("INTERVAL 1 HOUR")
    nxt = F.lead("bucket").over(Window.partitionBy(key).orderBy("bucket"))
    spans = counts.select(key, "bucket", "n", F.coalesce(nxt - one_hour, F.col("bucket")).alias("stop"))
    filled = spans.select(key, "bucket", "n", F.explode(hourly_buckets("bucket", "stop")).alias("hour"))
    return filled.select(key, F.col("hour").alias("bucket"),
                         F.when(F.col("hour") == F.col("bucket"), F.col("n")).otherwise(F.lit(0))
                         .cast("bigint").alias("counts"))


def slot_counts(matched: DataFrame, key: list[str], slot: Column,
                count_col: str | None = None) -> DataFrame:
    """``key, slot, n, lo, hi``: trips per key and slot with first and last time.

    These partial results add up: counts sum, ``lo`` takes the minimum and
    ``hi`` the maximum, so they can be kept per month and merged later.
    """
    counted = F.count(count_col) if count_col else F.count(F.lit(1))
    return (matched.groupBy(*key, slot.alias("slot"))
            .agg(counted.alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")))


def expand_slots(per_slot: DataFrame, key: list[str], period: int) -> DataFrame:
    """One row per slot occurring in each key's series, with summed counts."""
    per_key = (per_slot.groupBy(*key)
               .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                    F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("by_slot")))
    lo, hi = hour_bucket("lo"), hour_bucket("hi")
    length = hours_between(lo, hi) + 1
    first = week_slot(lo) if period == HOURS_PER_WEEK else F.hour(lo)
    slots = F.transform(F.sequence(F.lit(0), F.least(length, F.lit(period)) - 1),
                        lambda i: (first + i) % period)
    return (per_key.select(*key, "by_slot", F.explode(slots).alias("slot"))
            .select(*key, "slot",
                    F.coalesce(F.try_element_at("by_slot", F.col("slot")), F.lit(0))
                    .cast("bigint").alias("counts")))


def merge_slot_counts(parts: DataFrame, key: list[str]) -> DataFrame:
    """Add up partial slot counts (for example one set per archive month)."""
    return (parts.groupBy(*key, "slot")
            .agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")))


def _slot_profile(matched: DataFrame, key: list[str], slot: Column, period: int,
                  count_col: str | None) -> DataFrame:
    return expand_slots(slot_counts(matched, key, slot, count_col), key, period)


def hourly_profile(matched: DataFrame, hour_col: str = "start_hour",
                   count_col: str | None = None, key: list[str] | None = None) -> DataFrame:
    """``short_name, {hour_col}, counts``: the series folded by hour of day.

    Totals, not means. A key whose series spans fewer than 24 buckets has
    fewer rows; hours inside its span without trips have counts 0.
    """
    key = key or ["short_name"]
    prof = _slot_profile(matched, key, F.hour("ts"), 24, count_col)
    return prof.select(*key, F.col("slot").cast("int").alias(hour_col), "counts")


def weekday_hour_profile(matched: DataFrame) -> DataFrame:
    """``short_name, start_weekday, start_hour, counts`` over the series."""
    prof = _slot_profile(matched, ["short_name"], week_slot("ts"), HOURS_PER_WEEK, None)
    return prof.select("short_name",
                       (F.col("slot") / 24).cast("int").alias("start_weekday"),
                       (F.col("slot") % 24).cast("int").alias("start_hour"),
                       "counts")


def profile_from_series(series: DataFrame, hour_col: str = "start_hour") -> DataFrame:
    """Fold a gap-filled series by hour of day (the direct definition)."""
    return (series.groupBy("short_name", F.hour("bucket").cast("int").alias(hour_col))
            .agg(F.sum("counts").cast("bigint").alias("counts")))


def return_imbalance(trips: DataFrame, keys: DataFrame) -> DataFrame:
    """``short_name, hour, trips_ended, trips_started, imbalance``, 24 rows per station.

    Each end of a trip counts by itself, in its own hour. Both ends come from one
    scan and are counted before they meet the stations.
    """
    ends = F.array(*[F.struct(F.col(f"{end}_station_id").alias("short_name"), F.hour(time).alias("hour"),
                              F.lit(end == "start").alias("starts"))
                     for end, time in (("start", "started_at"), ("end", "ended_at"))])
    counts = trips.select(F.explode(ends).alias("e")).select("e.*").groupBy("short_name", "hour").agg(
        F.count_if(~F.col("starts")).alias("ended"), F.count_if("starts").alias("started"))
    hours = keys.select("short_name", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    ended, started = (F.coalesce(name, F.lit(0)) for name in ("ended", "started"))
    return hours.join(counts, ["short_name", "hour"], "left").select(
        "short_name", "hour", ended.alias("trips_ended"), started.alias("trips_started"),
        (ended - started).alias("imbalance"))


def hourly_mean(week_profile: DataFrame) -> DataFrame:
    """Mean of the weekday totals per station and hour, to one decimal.

    Halves round to even (0.25 gives 0.2), as ``rint`` does.
    """
    return (week_profile.groupBy("short_name", "start_hour")
            .agg(F.avg("counts").alias("m"))
            .select("short_name", "start_hour",
                    (F.rint(F.col("m") * 10) / 10).alias("mean_rides")))


def nest_by_station(profile: DataFrame, value_col: str = "counts",
                    hour_col: str = "start_hour") -> DataFrame:
    """One row per station: its profile rows as records sorted by hour.

    Each record repeats the key. A station has at most 24 records, so the
    collected list is bounded.
    """
    record = F.struct(F.col("short_name"), F.col(hour_col), F.col(value_col))
    return (profile.groupBy("short_name")
            .agg(F.sort_array(F.collect_list(record)).alias("records")))


def station_lookup(profile: DataFrame, short_name: str | None = None,
                   names: DataFrame | None = None) -> DataFrame:
    """Profile rows of one station, ``start_hour, counts``; none if unknown.

    The name matches exactly: no trimming, no case folding. With ``names``
    (a table with a ``short_name`` column) the rows of every name found are
    returned, keyed by ``short_name``.
    """
    if names is not None:
        wanted = names.select("short_name").where(F.col("short_name").isNotNull()).distinct()
        return profile.join(bounded_broadcast(wanted), "short_name", "left_semi")
    if not short_name:
        return profile.where(F.lit(False)).select("start_hour", "counts")
    return profile.where(F.col("short_name") == F.lit(short_name)).select("start_hour", "counts")
