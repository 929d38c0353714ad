"""Lookup request jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.jobs.profiles import hourly_profile
from spokewise.plans.lookups import serve_lookups
from spokewise.sources.tables import TableSet


def serve_hourly_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged lookup request answered from the hourly profile."""
    return serve_lookups(TableSet(spark, tables_dir).lookups(), hourly_profile(spark, tables_dir))
