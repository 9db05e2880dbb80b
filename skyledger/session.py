"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that stage intermediate tables or cut lineage write under the folder the
cluster names in ``spark.checkpoint.dir``. Only when the session has none (a
local run or a test) do we create one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "skyledger", extra: dict | None = None,
                  checkpoint_dir: str | None = None, driver_memory: str = "16g") -> SparkSession:
    """A session with the settings the ledger jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.constraintPropagation.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a local one if unset."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="skyledger-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def tune_session(spark: SparkSession) -> None:
    """Runtime settings the ledger plans rely on.

    Constraint propagation is switched off: the flag and geometry plans carry
    many derived columns, and inferring constraints over them costs more
    planning time than it can save (the filters that matter are explicit).
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    checkpoint_root(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def staged(df):
    """Write a DataFrame to the shared checkpoint folder and continue from that copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

