"""Writers for the tables the jobs produce.

Tables are Parquet folders.  Upserts write a new snapshot instead of changing
files in place, and partitioned writes use dynamic partition overwrite so a job
replaces only the partitions it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import exists


def run_bucket(run_id: Column | str, buckets: int) -> Column:
    c = F.col(run_id) if isinstance(run_id, str) else run_id
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table read back, which also
    cuts the lineage for later steps."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions present in ``df``; others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_runs(lines: DataFrame, runs: DataFrame, path: str, buckets: int = 64) -> None:
    """Make ``lines`` all that the table at ``path`` holds of ``runs``; other runs keep their lines.

    The table is partitioned by a hash of run_id: a folder for each run would cost more than its lines do once there are very
    many runs. Only buckets of ``runs`` are written, together with what they hold of other runs. Lines are sorted by run inside each file.
    """
    spark = lines.sparkSession
    bucket = run_bucket("run_id", buckets)
    written = lines.withColumn("run_bucket", bucket)
    if exists(spark, path):
        touched = [row.b for row in runs.select(bucket.alias("b")).distinct().collect()]  # at most one for each bucket
        schema = written.schema
        stored = spark.read.schema(schema).option("basePath", path).parquet(f"{path}/run_bucket=*").where(F.col("run_bucket").isin(touched))
        others = stored.select("run_id").distinct().join(runs.select("run_id"), "run_id", "left_anti")
        if not others.isEmpty():
            written = written.unionByName(stored.join(others, "run_id", "left_semi"))
    written = written.hint("rebalance", F.col("run_bucket")).sortWithinPartitions("run_bucket", "run_id", "line_no")
    overwrite_partitions(written, path, ("run_bucket",))


def replace_days(df: DataFrame, path: str, first: dt.date, end: dt.date) -> None:
    """Make ``df`` all that the table at ``path``, partitioned by ``day``, holds from ``first`` to the day before ``end``.

    Days of the range that ``df`` lacks become empty; days outside stay untouched.
    """
    spark = df.sparkSession
    overwrite_partitions(df, path, ("day",))
    days = spark.read.schema(df.schema).parquet(path).where((F.col("day") >= first) & (F.col("day") < end)).select("day").distinct()
    for row in days.join(df.select("day"), "day", "left_anti").collect():  # at most one row for each day of the range
        df.limit(0).drop("day").write.mode("overwrite").parquet(f"{path}/day={row.day}")
