"""Samples hold exactly the rows with the smallest seeded hashes."""

import pytest
from pyspark.sql import functions as F

from skyledger.operators.sampling import seeded_sample


@pytest.mark.parametrize("n", [0, 1, 137, 2999, 3000, 5000])
def test_sample_has_the_smallest_hashes(spark, n):
    rows = spark.range(3000).withColumn("value", F.col("id") * 2)
    order = rows.select("id", F.xxhash64(F.lit(7), "id").alias("h")).orderBy("h").collect()
    got = seeded_sample(rows.union(rows.limit(500)), "id", n, seed=7)
    assert got.columns == ["id", "value"]
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in order[:n])


def test_sample_of_nothing(spark):
    assert seeded_sample(spark.range(0), "id", 5, seed=7).collect() == []
