"""Station information feed documents from JSON files.

A feed document is ``{"last_updated": ..., "ttl": ..., "version": ...,
"data": {"stations": [...]}}``. Files may hold one pretty-printed document
each (``multi_line=True``) or one document per line. The result has the same
shape as the landed ``station_feed`` table, so every station operator works
on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("legacy_id", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("rental_methods", T.ArrayType(T.StringType())),
    T.StructField("has_kiosk", T.BooleanType()),
    T.StructField("station_type", T.StringType()),
])
FEED_SCHEMA = T.StructType([
    T.StructField("last_updated", T.LongType()),
    T.StructField("ttl", T.IntegerType()),
    T.StructField("version", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("stations", T.ArrayType(STATION_SCHEMA))])),
])


def read_station_feed(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Feed documents with a declared schema; station codes stay text."""
    return spark.read.schema(FEED_SCHEMA).option("multiLine", multi_line).json(path)
