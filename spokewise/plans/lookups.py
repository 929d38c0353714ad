"""Answering hourly-profile lookup requests in bulk.

The lookup service answers ``short_name`` with the station's hourly profile
records. Here a whole log of requests is answered in one job: each station's
records are collected once (at most 24 per station), and the requests are
joined to them. The per-station table is bounded by the number of stations
and broadcast after a size check, so a station that draws a large share of
requests causes no skewed shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, materialize

RECORDS = "array<struct<start_hour:int,counts:bigint>>"


def serve_lookups(lookups: DataFrame, profile: DataFrame) -> DataFrame:
    """``request_id, status, data`` for every request.

    Status 204 and no data when no name is given; otherwise 200 with the
    profile records of the exactly matching short name, or an empty list.
    """
    per_station = (profile.groupBy(F.col("short_name").alias("_name"))
                   .agg(F.collect_list(F.struct("start_hour", "counts")).alias("_records")))
    # Stored before its size is checked, so the trips are read once. A row weighs
    # as much as the 24 records it holds.
    answers = bounded_broadcast(materialize(per_station), DEFAULT_BROADCAST_ROWS // 24)
    joined = lookups.join(answers, lookups["short_name"] == answers["_name"], "left")
    missing = F.col("short_name").isNull()
    return joined.select(
        "request_id",
        F.when(missing, F.lit(204)).otherwise(F.lit(200)).cast("int").alias("status"),
        F.when(missing, F.lit(None).cast(RECORDS))
        .otherwise(F.coalesce(F.col("_records"), F.array().cast(RECORDS))).alias("data"))
