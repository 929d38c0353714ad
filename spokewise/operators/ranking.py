"""Zone assignment of trips, zone sizes and station rankings.

Trips are counted per start station before any zone is attached (aggregate
before join): the count shuffles at most one partial row per station and
task, and only the per-station counts meet the station-zone table. A station
in two zones ranks in both with its full count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.joins import bounded_broadcast
from spokewise.operators.ordering import with_position


def short_name_zones(station_zones: DataFrame) -> DataFrame:
    """Distinct ``short_name, ntacode, ntaname, boroname`` with a zone."""
    return (station_zones
            .where(F.col("ntacode").isNotNull() & F.col("short_name").isNotNull())
            .select("short_name", "ntacode", "ntaname", "boroname")
            .dropDuplicates(["short_name", "ntacode"]))


def join_start_station(trips: DataFrame, keys: DataFrame,
                       key_col: str = "start_station_id",
                       out_col: str = "start_short_name") -> DataFrame:
    """Add ``out_col``: ``key_col`` when it is a current short name, else null.

    ``keys`` is distinct, so the row count never changes.
    """
    k = bounded_broadcast(keys.select(F.col("short_name").alias(out_col)))
    return trips.join(k, trips[key_col] == k[out_col], "left")


def join_trip_zone(trips: DataFrame, keys: DataFrame, station_zones: DataFrame) -> DataFrame:
    """Trips with the zone of their matched start station, one row per zone."""
    matched = join_start_station(trips, keys)
    z = bounded_broadcast(short_name_zones(station_zones)
                          .withColumnRenamed("short_name", "_zone_key"))
    return (matched.join(z, matched["start_short_name"] == z["_zone_key"], "left")
            .drop("_zone_key"))


def trips_per_station(matched: DataFrame) -> DataFrame:
    """``short_name, trips`` from matched trips (``short_name`` column)."""
    return matched.groupBy("short_name").agg(F.count(F.lit(1)).alias("trips"))


def trips_per_zone_station(station_trips: DataFrame, station_zones: DataFrame) -> DataFrame:
    """``ntacode, short_name, trips`` for stations with trips and a zone."""
    z = bounded_broadcast(short_name_zones(station_zones).select("short_name", "ntacode"))
    return station_trips.join(z, "short_name", "inner").select("ntacode", "short_name", "trips")


def demand_by_zone_hour(station_hours: DataFrame, station_zones: DataFrame, zones: DataFrame) -> DataFrame:
    """``ntacode, start_hour, trips``, 24 rows per zone.

    ``station_hours`` has ``short_name, slot, n``: trips per station and hour of day.
    """
    z = bounded_broadcast(short_name_zones(station_zones).select("short_name", "ntacode"))
    counts = station_hours.join(z, "short_name").groupBy("ntacode", F.col("slot").alias("start_hour")).agg(
        F.sum("n").alias("trips"))
    hours = zones.where("ntacode is not null").select("ntacode").distinct().select(
        "ntacode", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("start_hour"))
    return hours.join(counts, ["ntacode", "start_hour"], "left").select(
        "ntacode", "start_hour", F.coalesce("trips", F.lit(0)).alias("trips"))


def rank_stations(zone_trips: DataFrame, count_col: str = "trips") -> DataFrame:
    """Dense rank by trips within each zone, busiest first, as ``int``."""
    w = Window.partitionBy("ntacode").orderBy(F.desc(count_col))
    return zone_trips.select("short_name", "ntacode",
                             F.dense_rank().over(w).cast("int").alias("station_rank"))


def stations_per_zone(station_zones: DataFrame) -> DataFrame:
    """Distinct station ids per zone, stations without trips included."""
    return (station_zones.where(F.col("ntacode").isNotNull())
            .groupBy("ntacode")
            .agg(F.count_distinct("station_id").alias("stations_count")))


def approx_stations_per_zone(station_zones: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (station_zones.where(F.col("ntacode").isNotNull())
            .groupBy("ntacode")
            .agg(F.approx_count_distinct("station_id", rsd).cast("double")
                 .alias("stations_estimate")))


def active_stations_per_zone(zone_trips: DataFrame) -> DataFrame:
    """Distinct start stations with trips per zone, from per-zone counts."""
    return (zone_trips.groupBy("ntacode")
            .agg(F.count_distinct("short_name").alias("stations_count")))


def approx_active_stations_per_zone(zone_trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (zone_trips.groupBy("ntacode")
            .agg(F.approx_count_distinct("short_name", rsd).cast("double")
                 .alias("stations_estimate")))


def top_stations_per_zone(zone_trips: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest start stations of each zone with their trip counts."""
    w = Window.partitionBy("ntacode").orderBy(F.desc("trips"), "short_name")
    return (zone_trips.select("*", F.row_number().over(w).cast("int").alias("position"))
            .where(F.col("position") <= k)
            .select("ntacode", "position", "short_name",
                    F.col("trips").cast("double").alias("est_trips")))


def join_zone_size(ranks: DataFrame, sizes: DataFrame) -> DataFrame:
    """Ranks with their zone's ``stations_count`` (rank r of n)."""
    s = bounded_broadcast(sizes)
    return ranks.join(s, "ntacode", "left").select("short_name", "ntacode", "station_rank",
                                                   "stations_count")


def ranked_stations(station_zones: DataFrame, zone_ranks: DataFrame) -> DataFrame:
    """Every station-zone row with the rank and size of that station in that zone.

    Both are null when the station has no trips or no zone; a station in two
    zones is never paired with the other zone's rank.
    """
    r = bounded_broadcast(zone_ranks.withColumnRenamed("short_name", "_sn")
                          .withColumnRenamed("ntacode", "_zone"))
    cond = (station_zones["short_name"] == r["_sn"]) & (station_zones["ntacode"] == r["_zone"])
    return (station_zones.join(r, cond, "left")
            .select("station_id", "short_name", "name", "boroname", "ntaname", "ntacode",
                    "lon", "lat", "station_rank", "stations_count"))


def edge_stations(station_zones: DataFrame) -> DataFrame:
    """Stations in two or more zones, with their zone codes sorted."""
    return (station_zones.where(F.col("ntacode").isNotNull())
            .groupBy("station_id", "short_name")
            .agg(F.count_distinct("ntacode").alias("zones"),
                 F.array_sort(F.collect_set("ntacode")).alias("ntacodes"))
            .where(F.col("zones") >= 2))


def unzoned_stations(station_zones: DataFrame) -> DataFrame:
    """Stations whose only row has no zone."""
    return (station_zones.where(F.col("ntacode").isNull())
            .select("station_id", "short_name", "name", "lon", "lat"))


def report_order() -> list:
    """Zone code descending, then rank, then short name (code-point order)."""
    return [F.desc("ntacode"), F.asc("station_rank"), F.asc("short_name")]


def ordered_ranking(zone_ranks: DataFrame) -> DataFrame:
    """The ranking in report order with its 1-based ``position``."""
    return with_position(zone_ranks, report_order())
