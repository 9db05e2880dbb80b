"""Distributed numbering and per-group top-k without a single-partition window.

Dense ids (new catalogue entries, persistent ids, positions) follow the order
of their rows. Spark samples the rows for range bounds and deals them into
sorted partitions of similar size, whatever the keys' spread; a row's number is
its place in its partition plus the rows of all partitions before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import staged

#: ``monotonically_increasing_id`` holds the partition above this bit and the row's place in it below.
_PLACE_BITS = 33


def dense_numbers(df: DataFrame, order_cols: list[Column | str], start: int, name: str) -> DataFrame:
    """Add ``name`` = start, start+1, ... one per row, in the order of ``order_cols``.

    The rows are written to the shared checkpoint folder before they are
    sampled and once more when they have their places, so that the numbers
    stay the same whatever is computed again later. The driver sees one count
    per partition.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    placed = staged(staged(df).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _PLACE_BITS)
    sizes = sorted((r["part"], r["count"]) for r in placed.groupBy(part.alias("part")).count().collect())
    first, starts = start, []
    for number, size in sizes:
        starts.append((number, first))
        first += size
    offsets = df.sparkSession.createDataFrame(starts, "_part long, _first long")
    place = F.col("_at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return placed.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        name, F.col("_first") + place).drop("_at", "_part", "_first")


def numbers_in_groups(df: DataFrame, group: str, key: str, name: str, width: int = 1 << 16) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group in the order of a whole-number key.

    A large group is numbered in key ranges of ``width``, so it is not sorted in one task.
    """
    ranged = df.withColumn("_range", F.floor(F.col(key) / F.lit(width)).cast("long"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_range").orderBy(key)
    return ranged.join(offsets, [group, "_range"]).withColumn(
        name, F.col("_offset") + F.row_number().over(inside)).drop("_range", "_offset")


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                    k: int, rank_name: str = "rank", salt_buckets: int = 16,
                    salt_of: Column | None = None) -> DataFrame:
    """The first k rows of each group by ``order_cols``, with their rank 1..k.

    A first pass ranks inside (group, salt) sub-groups and keeps k rows each,
    so one very large group is split over many tasks; the second pass ranks
    the at most k * salt_buckets survivors of each group.
    """
    if salt_of is None:
        salt_of = F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt_of, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    first = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        first.drop("_r", "_salt")
        .withColumn(rank_name, F.row_number().over(w2))
        .filter(F.col(rank_name) <= k)
    )
