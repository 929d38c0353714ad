"""Saved copies of a run's intermediate tables.

Each table is written as Parquet under one stage folder and read back from
there, so later steps start from the saved copy instead of recomputing it.
Writing again replaces a copy. Prepared trips are partitioned by system and
source month, so a month-range read touches only its own folders. The stage
folder belongs to the job that stages into it: saving a table again replaces
that table's copy there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PARTITIONS = {"prepared_trips": ["system", "source_month"]}


def save_stage(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as ``{folder}/{name}`` (replacing it) and read it back."""
    path = f"{folder.rstrip('/')}/{name}"
    writer = df.write.mode("overwrite")
    if name in PARTITIONS:
        # Replace the whole copy, not only the partitions present in df.
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*PARTITIONS[name])
    writer.parquet(path)
    return load_stage(df.sparkSession, folder, name)


def load_stage(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}")
