"""A saved table that is replaced as a whole.

Every write makes a new ``version=N`` folder, so the new content may be computed
from the old one, and a write that was stopped is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.session import child_folders, path_exists


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        return sorted(int(name.removeprefix("version=")) for name in child_folders(self.spark, self.path)
                      if name.startswith("version="))

    def current(self) -> DataFrame | None:
        """The newest complete version; None if there is none."""
        for number in reversed(self._versions()):
            path = f"{self.path}/version={number}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return self.spark.read.parquet(path)
        return None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version and read it back."""
        path = f"{self.path}/version={max(self._versions(), default=0) + 1}"
        rows.write.parquet(path)
        return self.spark.read.parquet(path)
