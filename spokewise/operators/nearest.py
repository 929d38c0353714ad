"""The nearest other stations of each station, at any distance.

Points on the globe become points of a unit sphere, so that neither the date line
nor the poles are special, and the sphere is divided into cubes, each of which is
divided into eight smaller ones and so on. A station looks around in the smallest
cube that holds enough stations: its neighbours are no farther off than that cube's
diagonal. So each station meets a few others, however dense its part of the globe
is, and one far off still gets its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.joins import bounded_broadcast, materialize

EARTH_RADIUS_M = 6_371_008.8
#: The largest cube holds the globe; the smallest ones have sides of some 10 cm.
LARGEST_SIDE = 4.0
HALVINGS = 28
#: Points whose neighbours one task looks for, about.
POINTS_AT_ONCE = 5_000


def great_circle_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Metres between two points, by the haversine formula, exact for short distances too."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + (
        F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """``station_id, position, short_name, near_station_id, near_short_name, distance_m``.

    ``stations`` has ``station_id, short_name, lon, lat``, each id once; those
    without coordinates are left out. Equal distances go by id.
    """
    stations = materialize(stations.select("station_id", "short_name", "lon", "lat").dropna(subset=["lon", "lat"]))
    # At one point only the first k + 1 stations can be a neighbour of anyone.
    first = Window.partitionBy("lon", "lat").orderBy("station_id")
    lon, lat = F.radians("lon"), F.radians("lat")
    spots = materialize(stations.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).groupBy("lon", "lat").agg(
        F.array_sort(F.collect_list(F.struct("station_id", "short_name"))).alias("held")).withColumns(
        {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}))
    closest = Window.partitionBy("station_id").orderBy("distance_m", "near.station_id")
    pairs = _near_spots(spots, k).select("lon", "lat", "distance_m", F.explode("held").alias("near"))
    return stations.join(pairs, ["lon", "lat"]).where("station_id != near.station_id").withColumn(
        "position", F.row_number().over(closest)).where(F.col("position") <= k).select(
        "station_id", "position", "short_name", F.col("near.station_id").alias("near_station_id"),
        F.col("near.short_name").alias("near_short_name"), "distance_m")


def _near_spots(spots: DataFrame, k: int) -> DataFrame:
    """``lon, lat, distance_m, held``: the k + 1 nearest spots of each one, itself included."""
    order = Window.partitionBy("lon", "lat").orderBy("distance_m", F.get("held", F.lit(0))["station_id"])
    return spots_around(spots, k).withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n")


def spots_around(spots: DataFrame, k: int) -> DataFrame:
    """``lon, lat, distance_m, held``: a few spots around each one, the k + 1 nearest among them.

    ``spots`` has ``lon, lat, held`` and the place ``x, y, z`` on the unit sphere.
    """
    side = LARGEST_SIDE * F.pow(F.lit(0.5), F.col("halved"))
    keys = ["halved", "cx", "cy", "cz"]

    def cube(width: Column) -> dict[str, Column]:
        return {f"c{axis}": F.floor((F.col(axis) + 1) / width) for axis in "xyz"}

    # The smallest cube around each spot that holds k + 1 of them; the largest one if there are fewer.
    nested = spots.select("lon", "lat", "x", "y", "z", F.explode(F.sequence(F.lit(0), F.lit(HALVINGS))).alias("halved")).withColumns(cube(side))
    full = materialize(nested.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > k) | (F.col("halved") == 0)).drop("n"))
    asked = materialize(nested.join(bounded_broadcast(full), keys).groupBy("lon", "lat").agg(
        F.max("halved").alias("halved"), *(F.first(axis).alias(axis) for axis in "xyz")))
    # Cubes twice as wide as that one: with those around them they reach farther than its diagonal.
    wanted = asked.withColumns(cube(2 * side))
    for axis in "xyz":
        wanted = wanted.withColumn(f"c{axis}", F.explode(F.sequence(F.col(f"c{axis}") - 1, F.col(f"c{axis}") + 1)))
    used = [row.halved for row in asked.select("halved").distinct().collect()]
    held = spots.withColumn("halved", F.explode(F.array(*map(F.lit, used)).cast("array<int>"))).withColumns(cube(2 * side)).select(
        *keys, "held", *(F.col(name).alias(f"{name}2") for name in ("lon", "lat", "x", "y", "z")))
    tasks = -(-spots.count() // POINTS_AT_ONCE) or 1
    apart = sum((F.col(axis) - F.col(f"{axis}2")) * (F.col(axis) - F.col(f"{axis}2")) for axis in "xyz")
    return wanted.repartition(tasks, *keys).join(held.repartition(tasks, *keys), keys).where(apart <= 3.000003 * side * side).select(
        "lon", "lat", great_circle_m(F.col("lon"), F.col("lat"), F.col("lon2"), F.col("lat2")).alias("distance_m"), "held")
