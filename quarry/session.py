"""Session settings shared by every job.

Jobs receive a SparkSession from the caller; they only adjust runtime settings
that change results (the session time zone) and read storage locations from the
session instead of inventing machine-local folders.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the one runtime setting results depend on: the session time zone.

    All timestamps are interpreted in UTC, so calendar days and months do not
    depend on the machine the job runs on. Everything else (adaptive execution,
    skew-join handling, partition sizing) is left to the session; the plans
    assume Spark's defaults, under which adaptive execution is on.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext). Raises if neither is set: streaming progress and lineage
    cuts must live on storage every executor and a restarted driver can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of managed tables (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
