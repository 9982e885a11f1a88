"""Session settings the library relies on, and where it writes its tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps and adaptive execution, which
# re-plans joins from runtime sizes (broadcasting a side only once its measured
# size is under the threshold), coalesces small shuffle partitions and splits
# skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stored JSON documents may repeat a key; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

WAREHOUSE_CONF = "spark.logdelta.warehouse"


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``)."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
    return found


def warehouse_dir(spark: SparkSession) -> str:
    """Folder for the tables the jobs write, the same in every session with the same settings.

    It is ``spark.logdelta.warehouse`` if set, else a folder in the shared checkpoint folder that the cluster or the
    session names, else one inside Spark's SQL warehouse.
    """
    found = spark.conf.get(WAREHOUSE_CONF, None)
    if found:
        return found.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared and spark.sparkContext.getCheckpointDir():
        # Spark keeps the checkpoints of a session in a new folder of its own inside the one it was given.
        shared = spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if shared:
        return shared.rstrip("/") + "/logdelta-warehouse"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/logdelta"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the warehouse."""
    return f"{warehouse_dir(spark)}/{job}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, job: str, root: str) -> str:
    """The lasting folder of ``job`` for the tables under ``root``: the same one each time."""
    return f"{warehouse_dir(spark)}/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
