"""A keyed table that streaming micro-batches upsert into.

Each micro-batch writes the rows whose values changed into its own folder,
``batch={id}``, replacing that folder if the batch is replayed after a
failure, so a restart never adds a batch twice. The current value of a key
is its row from the latest batch that wrote it: a hash aggregation keeps the
greatest ``(batch, values)`` per key, map-side first.

Every ``compact_every`` batches the current table is written once more as
``compact={id}``; reads start from the newest compacted copy and add only
the batches after it, so a long-running stream reads a bounded number of
folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.session import child_folders


class UpsertTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str,
                 compact_every: int = 20):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            snapshot = self._current(upto=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{self.path}/compact={batch_id}")

    def _folders(self, prefix: str) -> list[int]:
        return sorted(int(name.split("=", 1)[1]) for name in child_folders(self.spark, self.path)
                      if name.startswith(prefix + "=") and name.split("=", 1)[1].isdigit())

    def _current(self, upto: int | None = None) -> DataFrame:
        batches = [b for b in self._folders("batch") if upto is None or b <= upto]
        base = max((c for c in self._folders("compact") if upto is None or c < upto), default=None)
        parts = []
        if base is not None:
            parts.append(self.spark.read.schema(self.schema)
                         .parquet(f"{self.path}/compact={base}")
                         .withColumn("batch", F.lit(base).cast("int")))
        for b in batches:
            if base is None or b > base:
                parts.append(self.spark.read.schema(self.schema)
                             .parquet(f"{self.path}/batch={b}")
                             .withColumn("batch", F.lit(b).cast("int")))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        values = [c for c in rows.columns if c not in self.keys and c != "batch"]
        latest = F.max(F.struct("batch", *values))
        return (rows.groupBy(*self.keys).agg(latest.alias("_v"))
                .select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]))

    def current(self) -> DataFrame:
        """One row per key: its values from the latest batch that wrote it."""
        return self._current()
