"""The serving table ``summary_hourly`` over JDBC.

The table has exactly three columns: ``short_name`` as text (so filters on it
push down and '2000.10' stays apart from '2000.1'), ``start_hour`` and
``counts`` as integers. Writing replaces the table and inserts in batches of
5,000 rows from the executors. The connection URL often carries credentials,
so it is never logged or put in an error message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE = "summary_hourly"
COLUMN_TYPES = "short_name VARCHAR(256), start_hour INTEGER, counts INTEGER"
BATCH_ROWS = 5000


def write_summary_table(profile: DataFrame, url: str | None, table: str = TABLE,
                        properties: dict[str, str] | None = None) -> bool:
    """Replace ``table`` with the profile; skipped (False) when ``url`` is unset."""
    if not url:
        return False
    rows = profile.select(F.col("short_name").cast("string"),
                          F.col("start_hour").cast("int"),
                          F.col("counts").cast("int"))
    (rows.write.mode("overwrite")
     .option("createTableColumnTypes", COLUMN_TYPES)
     .option("batchsize", BATCH_ROWS)
     .jdbc(url, table, properties=properties or {}))
    return True


def read_summary_table(spark: SparkSession, url: str, table: str = TABLE,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """All rows of the serving table, counts widened to ``bigint``."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.select(F.col("short_name").cast("string"), F.col("start_hour").cast("int"),
                     F.col("counts").cast("bigint"))
