"""Writing tables: appends, replacements, dated site exports and CSV dumps.

Parquet has no transactions, so writers are ordered (entries before links)
and appends are guarded by anti-joins on the key, which makes a rerun after
a crash repair the tables instead of duplicating rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_new(spark: SparkSession, df: DataFrame, path: str, key: list[str]) -> int:
    """Append rows whose key is not yet in the table; returns the number appended, counted as they are written.

    Repeating the call adds nothing.
    """
    if path_exists(spark, path):
        existing = spark.read.parquet(path).select(*key)
        df = df.join(existing, key, "left_anti")
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(path)
    return written.get.get("n", 0)


def replace_table(spark: SparkSession, df: DataFrame, table_root: str) -> str:
    """Replace a table derived from itself without overwriting the path being read.

    The new version is written to a fresh folder, then a pointer row names it.
    The newest pointer counts and old ones stay, so a stop at any moment
    leaves a current version. Returns the new version's path.
    """
    version = f"v{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
    target = os.path.join(table_root, version)
    df.write.mode("errorifexists").parquet(target)
    _write_pointer(spark, table_root, version)
    return target


def _write_pointer(spark: SparkSession, table_root: str, version: str) -> None:
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").json(
        os.path.join(table_root, "_current"))


def current_version(spark: SparkSession, table_root: str) -> str | None:
    pointer = os.path.join(table_root, "_current")
    if not path_exists(spark, pointer):
        return None
    newest = spark.read.schema("version string").json(pointer).agg(F.max("version")).first()[0]
    return os.path.join(table_root, newest) if newest else None


def read_current(spark: SparkSession, table_root: str, schema) -> DataFrame:
    path = current_version(spark, table_root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def publish_targets(df: DataFrame, root: str, site: str, day: dt.date) -> str:
    """Write the site's list for a day as Parquet partitioned by site and date.

    Files hold request_id ranges in order. A rerun for the same day replaces
    only that day's partition. Pointer rows mark the latest day as current.
    """
    spark = df.sparkSession
    out = (
        df.withColumn("site", F.lit(site)).withColumn("date", F.lit(day.isoformat()))
        .repartitionByRange("request_id").sortWithinPartitions("request_id")
    )
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("site", "date").parquet(root))
    latest = (
        spark.read.parquet(root).filter(F.col("site") == site)
        .agg(F.max(F.col("date").cast("string"))).first()[0]
    )
    spark.createDataFrame([(site, latest)], "site string, date string").coalesce(1).write.mode(
        "append").json(os.path.join(root, f"_current_{site}"))
    return os.path.join(root, f"site={site}", f"date={day.isoformat()}")


def current_export(spark: SparkSession, root: str, site: str) -> DataFrame:
    """The site's current list: the partition the pointer names."""
    pointer = spark.read.schema("site string, date string").json(os.path.join(root, f"_current_{site}"))
    latest = pointer.agg(F.max("date")).first()[0]
    return (spark.read.parquet(root)
            .filter((F.col("site") == site) & (F.col("date").cast("string") == latest))
            .drop("site", "date"))


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> str:
    """One CSV folder with a header; refuses an existing path unless ``overwrite``."""
    (df.write.mode("overwrite" if overwrite else "errorifexists").option("header", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
