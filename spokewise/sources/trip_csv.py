"""Typed trips from CSV text, aligned by header name.

Both layouts arrive as maps from header name to field text (from archives) or
as CSV files. Current-layout files carry ``started_at``; old-layout files
carry ``starttime`` and spell names with spaces ("start station id"), which
the cleaning rule turns into the old table's column names.

Timestamps read as wall clock 'YYYY-MM-DD HH:MM:SS' with an optional
fraction; anything else is null. Station ids and names stay text exactly as
written, so '2000.10' keeps its trailing zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.names import clean_key
from spokewise.functions.time import parse_wall_clock
from spokewise.operators.joins import bounded_broadcast

# Current-layout trip columns and their types.
TRIP_COLUMNS = [
    ("ride_id", "string"), ("rideable_type", "string"),
    ("started_at", "timestamp_ntz"), ("ended_at", "timestamp_ntz"),
    ("start_station_name", "string"), ("start_station_id", "string"),
    ("end_station_name", "string"), ("end_station_id", "string"),
    ("start_lat", "double"), ("start_lng", "double"), ("end_lat", "double"), ("end_lng", "double"),
    ("member_casual", "string"),
]
# Old-layout trip columns (after name cleaning) and their types.
LEGACY_COLUMNS = [
    ("tripduration", "bigint"), ("starttime", "timestamp_ntz"), ("stoptime", "timestamp_ntz"),
    ("start_station_id", "bigint"), ("start_station_name", "string"),
    ("start_station_latitude", "double"), ("start_station_longitude", "double"),
    ("end_station_id", "bigint"), ("end_station_name", "string"),
    ("end_station_latitude", "double"), ("end_station_longitude", "double"),
    ("bikeid", "bigint"), ("usertype", "string"), ("birth_year", "int"), ("gender", "int"),
]


def _typed(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    if kind == "timestamp_ntz":
        return parse_wall_clock(text)
    return text.try_cast(kind)


def is_current_layout(fields: Column) -> Column:
    return F.map_contains_key(fields, "started_at")


def is_legacy_layout(fields: Column) -> Column:
    return F.exists(F.map_keys(fields), lambda k: clean_key(k) == "starttime")


def current_trips(fields: Column) -> list[Column]:
    """The 13 typed trip columns from a header-keyed map."""
    return [_typed(fields.getItem(name), kind).alias(name) for name, kind in TRIP_COLUMNS]


def legacy_trips(fields: Column) -> list[Column]:
    """The typed old-layout columns from a header-keyed map (keys cleaned)."""
    cleaned = F.map_from_entries(F.transform(
        F.map_entries(fields),
        lambda e: F.struct(clean_key(e["key"]).alias("key"), e["value"].alias("value"))))
    return [_typed(cleaned.getItem(name), kind).alias(name) for name, kind in LEGACY_COLUMNS]


def read_trip_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Current-layout trips from CSV files, columns aligned by header name.

    The widest line sets how many text columns are read. A quoted field may hold
    line breaks, so a file is read by one task. A header
    line is recognised by a field equal to ``started_at`` (no value is);
    each file's header is joined back to its lines by file name, so files
    with reordered columns or repeated header lines read correctly. Raises
    ``FileNotFoundError`` when no file matches.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    try:
        commas = F.length("value") - F.length(F.replace("value", F.lit(","), F.lit("")))
        columns = (spark.read.text(paths).agg(F.max(commas)).first()[0] or 0) + 1
        schema = ", ".join(f"_c{i} string" for i in range(columns))
        raw = (spark.read.schema(schema).option("header", False).option("quote", '"')
               .option("escape", '"').option("mode", "PERMISSIVE").option("multiLine", True)
               .csv(paths))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"no trip CSV file matches {paths}") from None
        raise
    values = F.array(*[F.col(f"_c{i}") for i in range(columns)])
    lines = raw.select(F.input_file_name().alias("file"), values.alias("v"))
    # array_contains is null, not false, when the array also holds nulls.
    is_header = F.coalesce(F.array_contains("v", "started_at"), F.lit(False))
    headers = (lines.where(is_header).groupBy("file").agg(F.first("v").alias("h")))
    data = lines.where(~is_header)
    joined = data.join(bounded_broadcast(headers), "file", "inner")
    pairs = F.arrays_zip(F.col("h").alias("k"), F.col("v").alias("x"))
    named = F.filter(pairs, lambda p: p["k"].isNotNull())
    fields = F.map_from_entries(F.transform(
        named, lambda p: F.struct(p["k"].alias("key"),
                                  F.when(p["x"] != "", p["x"]).alias("value"))))
    out = joined.select(fields.alias("fields"), "file")
    return out.select(*current_trips(F.col("fields")),
                      F.url_decode(F.replace(F.regexp_extract("file", r"([^/]+)$", 1), F.lit("+"), F.lit("%2B")))
                      .alias("file"))
