"""Jobs that start from stored results: a second load, and archives in place of earlier runs' lines."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from logdelta.plans import jobs

from .conftest import sf_dir

COUNTS = ("run_id", "state", "total_changes", "significant_changes")


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def verdicts(spark):
    return jobs.run_verdicts(spark, sf_dir("sf0.001"))


def test_damaged_archives_make_cold_starts(spark):
    root = sf_dir("sf0.001")
    found, resolved = jobs.diff_stored_logs(spark, root), jobs.resolve_baselines(spark, root)
    lines = jobs.read_log_archives(spark, root).select(F.col("artifact_id").alias("baseline_artifact_id")).distinct()
    readable = resolved.join(lines, "baseline_artifact_id", "left_semi")
    assert _rows(found.where("state <> 'cold-start'"), "run_id") == _rows(readable, "run_id")
