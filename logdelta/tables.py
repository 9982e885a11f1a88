"""Access to the input tables, stored as Parquet folders or files under one root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "log_lines",
    "workflow_runs",
    "artifacts",
    "log_archives",
    "pull_requests",
    "outbox",
    "posted_messages",
    "stored_reports",
    "workflow_policies",
    "run_steps",
)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system and path object of ``path``, wherever it is stored."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def is_file(spark: SparkSession, path: str) -> bool:
    store, found = _file_system(spark, path)
    return store.exists(found) and store.getFileStatus(found).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    store, found = _file_system(spark, path)
    return store.exists(found)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the calling job has made itself."""
    store, found = _file_system(spark, path)
    store.delete(found, True)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    return candidate if exists(spark, candidate) else f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, root, name))


class Tables:
    """Lazy handles on the input tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
