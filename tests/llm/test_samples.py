from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from spokewise.llm.samples import hash_sample


def test_sample_has_the_wanted_size_of_each_group(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 7 > 0, F.col("id")).alias("key"), F.when(F.col("id") < 9, "few").when(
            F.col("id") < 19_000, "many").alias("kind"))
    found = [(r.key, r.kind) for r in hash_sample(rows.unionByName(rows), "key", "kind", 500).collect()]
    assert Counter(kind for _, kind in found) == {"few": 7, "many": 500}
    assert len(set(found)) == len(found) and all(key is not None for key, _ in found)
    assert set(found) == set(map(tuple, hash_sample(rows.repartition(5), "key", "kind", 500).collect()))
    assert hash_sample(rows.limit(0), "key", "kind", 500).count() == 0
