"""Distributed numbering and top-k do not depend on how the input is partitioned."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions.numbering import dense_numbers, numbers_in_groups, top_k_per_group


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=300, unique=True),
       st.integers(min_value=1, max_value=7))
def test_dense_numbers_follow_key_order_whatever_the_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    out = dense_numbers(df, ["k"], 100, "n").collect()
    got = {r["k"]: r["n"] for r in out}
    assert got == {k: 100 + i for i, k in enumerate(sorted(keys))}


def test_numbering_has_no_unpartitioned_window(spark):
    sparse = spark.range(0, 1 << 60, 1 << 50).toDF("k")
    out = dense_numbers(sparse, ["k"], 0, "n")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SinglePartition" not in plan
    assert [r.n for r in out.orderBy("k").collect()] == list(range(1 << 10))
    assert dense_numbers(sparse.limit(0), ["k"], 5, "n").collect() == []


def test_numbers_in_groups_follow_the_key(spark):
    df = spark.createDataFrame([(g, k) for g in (1, 2, 3) for k in range(g, 90, g)], "g int, k long").repartition(5)
    got = {(r.g, r.k): r.n for r in numbers_in_groups(df, "g", "k", "n", width=10).collect()}
    assert got == {(g, k): n for g in (1, 2, 3) for n, k in enumerate(range(g, 90, g), 1)}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50)), min_size=1, max_size=200),
       st.integers(min_value=1, max_value=5))
def test_top_k_equals_sorting_each_group(spark, rows, parts):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, v int, id long").repartition(parts)
    got = {(r["g"], r["rank"]): r["id"] for r in top_k_per_group(
        df, ["g"], [F.col("v").desc(), F.col("id")], 3, salt_buckets=4, salt_of=F.xxhash64("id")).collect()}
    want = {}
    for g in {r[0] for r in data}:
        members = sorted([r for r in data if r[0] == g], key=lambda r: (-r[1], r[2]))[:3]
        for rank, r in enumerate(members, 1):
            want[(g, rank)] = r[2]
    assert got == want
