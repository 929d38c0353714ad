"""Neighbourhood zones from GeoJSON features.

A zone is a Feature with string properties (``NTACode``, ``NTAName``,
``BoroName``, ...) and a Polygon or MultiPolygon geometry. Property keys are
cleaned (``NTACode`` -> ``ntacode``), values stay exactly as stored, and every
geometry becomes MultiPolygon coordinates: parts, rings, vertices, [lon, lat].
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.functions.names import clean_map_keys

MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))

# A Feature with its coordinates kept as raw JSON text; the text is parsed
# once the geometry type is known.
FEATURE_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])
# One JSON object per line: either a Feature or a whole FeatureCollection.
GEOJSON_LINE_SCHEMA = T.StructType(FEATURE_SCHEMA.fields + [
    T.StructField("features", T.ArrayType(FEATURE_SCHEMA)),
])

ZONE_COLUMNS = ["ntacode", "ntaname", "boroname", "borocode", "countyfips",
                "shape_leng", "shape_area"]


def multipolygon_coordinates(geometry_type, coordinates_text):
    """Parse GeoJSON coordinate text into MultiPolygon coordinates."""
    return (F.when(geometry_type == "Polygon",
                   F.array(F.from_json(coordinates_text, POLYGON)))
            .when(geometry_type == "MultiPolygon",
                  F.from_json(coordinates_text, MULTIPOLYGON)))


def zone_features(features: DataFrame) -> DataFrame:
    """``properties`` (cleaned keys), ``geometry_type``, ``coordinates``."""
    return features.select(
        clean_map_keys(F.col("properties")).alias("properties"),
        F.col("geometry.type").alias("geometry_type"),
        multipolygon_coordinates(F.col("geometry.type"), F.col("geometry.coordinates"))
        .alias("coordinates"))


def geojson_zone_scan(features: DataFrame) -> DataFrame:
    """One row per zone feature: the named properties and the geometry."""
    z = zone_features(features)
    props = [F.col("properties").getItem(k).alias(k) for k in ZONE_COLUMNS]
    return z.select(*props, "geometry_type", "coordinates")


def read_geojson_features(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Features from GeoJSON files: Feature lines or FeatureCollections.

    Line-delimited files may hold a Feature or a FeatureCollection per line;
    ``multi_line=True`` reads each file as one (pretty-printed) document.
    """
    docs = spark.read.schema(GEOJSON_LINE_SCHEMA).option("multiLine", multi_line).json(path)
    collections = (docs.where(F.col("features").isNotNull())
                   .select(F.explode("features").alias("f")).select("f.*"))
    singles = docs.where(F.col("features").isNull() & (F.col("type") == "Feature")) \
        .select("type", "properties", "geometry")
    return singles.unionByName(collections)


def read_zones(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """:func:`geojson_zone_scan` over GeoJSON files."""
    return geojson_zone_scan(read_geojson_features(spark, path, multi_line))
