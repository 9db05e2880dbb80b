"""Reading stored tables (Parquet folders, single Parquet files, JDBC) and single target files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.quality import ValidationError, cast_failures, conform_schema


def table_path(root: str, name: str) -> str:
    """Path of a named table under a folder: ``<root>/<name>.parquet`` when present, else ``<root>/<name>``."""
    single = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(single):
        return single
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
               where: str | None = None, types: dict[str, str] | None = None,
               jdbc: dict[str, str] | None = None) -> DataFrame:
    """Scan a stored table: Parquet under ``root``, a catalog table, or a JDBC source.

    ``root`` may be a folder of Parquet tables, ``"catalog"`` for a table of
    the session catalog, or ``"jdbc"`` with connection options in ``jdbc``
    (``url``, and optionally ``partitionColumn``, ``lowerBound``,
    ``upperBound``, ``numPartitions`` for a partitioned read). ``columns`` and
    ``where`` are applied as a projection and a filter, which Spark pushes to
    the scan; ``types`` casts columns by name.
    """
    if root == "catalog":
        df = spark.table(name)
    elif root == "jdbc":
        df = spark.read.format("jdbc").options(**(jdbc or {})).option("dbtable", name).load()
    else:
        df = spark.read.parquet(table_path(root, name))
    if where:
        df = df.filter(where)
    if columns:
        df = df.select(*columns)
    for col, typ in (types or {}).items():
        df = df.withColumn(col, F.col(col).cast(typ))
    return df


def read_targets(spark: SparkSession, path: str | DataFrame, cast: bool = False) -> DataFrame:
    """Read one target file by suffix (.csv or .parquet), or take a DataFrame, then conform it.

    Any other suffix is a ValueError. With ``cast`` values are cast to the
    schema types and a value that cannot be cast is a ValidationError.
    """
    if isinstance(path, DataFrame):
        df = path
    elif str(path).endswith(".csv"):
        df = spark.read.option("header", True).option("inferSchema", False).csv(str(path))
        cast = True
    elif str(path).endswith(".parquet"):
        df = spark.read.parquet(str(path))
    else:
        raise ValueError(f"unsupported target file type: {path}")
    if cast:
        bad = df.select(cast_failures(df).alias("_bad")).agg(F.sum("_bad")).first()[0] or 0
        if bad:
            raise ValidationError(f"Invalid values: {bad} values cannot be cast to the target schema")
    return conform_schema(df, cast=cast)
