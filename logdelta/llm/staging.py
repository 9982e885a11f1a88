"""Steps written once to the shared folder and read back.

A written step is computed once however often it is used, and a lost executor
costs only the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logdelta.session import run_dir

# Rows in one Arrow batch of whole texts: bounds the memory of a Python worker.
TEXT_ROWS_PER_BATCH = 1000


def stage(spark: SparkSession, step: DataFrame, name: str) -> DataFrame:
    """Write ``step`` under the session's shared folder and return it as read back."""
    path = run_dir(spark, f"llm/{name}")
    step.write.parquet(path)
    return spark.read.schema(step.schema).parquet(path)


def small_text_batches(spark: SparkSession) -> None:
    """Let Python workers receive texts in small batches, since one text can be megabytes long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS_PER_BATCH)
