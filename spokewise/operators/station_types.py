"""Groups of stations whose day has the same shape, by k-means over their hourly shares."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.joins import materialize

HOURS = 24
#: Group means that move less than this stand still.
STILL = 1e-9


def day_curves(profile: DataFrame) -> DataFrame:
    """``short_name, curve``: the share of each hour of day in a station's trips."""
    by_hour = [F.coalesce(F.sum(F.when(F.col("start_hour") == hour, F.col("counts"))), F.lit(0)) for hour in range(HOURS)]
    counts = profile.groupBy("short_name").agg(F.array(*by_hour).alias("n"), F.sum("counts").alias("total"))
    return counts.select("short_name", F.transform("n", lambda n: n / F.col("total")).alias("curve"))


def _distance(curve: Column, centre: np.ndarray) -> Column:
    squares = F.zip_with(curve, F.array(*[F.lit(float(x)) for x in centre]), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _nearest(centres: np.ndarray) -> Column:
    """Distance and number, from 0, of the nearest centre; of equally near ones the first."""
    return F.array_min(F.array(*[
        F.struct(_distance(F.col("curve"), centre).alias("distance"), F.lit(number).alias("number"))
        for number, centre in enumerate(centres)]))


def station_types(profile: DataFrame, groups: int = 6) -> DataFrame:
    """``short_name, station_type, distance`` for each station of an hourly profile.

    Every station weighs the same, however many trips it has. Stations with equal
    curves share a group, no group is empty, and no station is nearer to another
    group's mean than to its own. With fewer curves than groups each curve is a group.
    """
    stations = materialize(day_curves(profile))
    curves = materialize(stations.groupBy("curve").agg(F.count("*").cast("double").alias("weight")))
    few = curves.select("curve").limit(groups + 1).collect()
    if not few:
        return stations.select("short_name", F.lit(1).alias("station_type"), F.lit(0.0).alias("distance"))
    centres = np.array([row.curve for row in few]) if len(few) <= groups else _settled(curves, _start(curves, groups))
    return stations.withColumn("near", _nearest(centres)).select(
        "short_name", (F.col("near.number") + 1).alias("station_type"), "near.distance")


def _start(curves: DataFrame, groups: int) -> np.ndarray:
    model = KMeans(k=groups, seed=1, weightCol="weight").fit(curves.select(array_to_vector("curve").alias("features"), "weight"))
    centres = np.array(model.clusterCenters())
    # Groups that were not found start where no curve is, and are filled below.
    return np.vstack([centres, np.full((groups - len(centres), HOURS), 9.0)])


def _settled(curves: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Move each centre to the mean of its group until all stand still.

    An empty group takes the curve that lies farthest from its own centre. Each step
    brings the curves nearer to their centres in all, so it ends.
    """
    sums = [F.sum(F.col("weight") * F.get("curve", F.lit(hour))) / F.sum("weight") for hour in range(HOURS)]
    while True:
        near = curves.withColumn("near", _nearest(centres))
        found = near.groupBy("near.number").agg(F.array(*sums).alias("mean"), F.max_by("curve", "near.distance").alias("far"),
                                                F.max("near.distance").alias("distance")).collect()
        moved = centres.copy()
        for row in found:
            moved[row.number] = row["mean"]
        empty = sorted(set(range(len(centres))) - {row.number for row in found})
        for number, row in zip(empty, sorted(found, key=lambda row: -row.distance), strict=False):
            moved[number] = row.far
        if not empty and np.abs(moved - centres).max() < STILL:
            return moved
        centres = moved
