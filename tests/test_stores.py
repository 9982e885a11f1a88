"""Tables that outlive a session: a job that runs again leaves one copy of everything."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logdelta.plans import jobs
from logdelta.session import store_dir
from logdelta.sources import runs, sinks

from .conftest import sf_dir


@pytest.fixture
def next_session(spark):
    """Gives the session a checkpoint folder as a new one would get it."""
    used = spark.sparkContext.getCheckpointDir()
    shared = tempfile.mkdtemp(prefix="shared-")

    def start():
        spark.sparkContext.setCheckpointDir(shared)

    start()
    yield start
    spark.sparkContext._jsc.sc().setCheckpointDir(os.path.dirname(used.removeprefix("file:")))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_days_without_new_rows_are_emptied_and_others_kept(spark):
    path = tempfile.mkdtemp(prefix="days-") + "/table"
    day = [dt.date(2026, 3, n) for n in range(1, 6)]
    table = spark.createDataFrame([(i, d) for i, d in enumerate(day)], "run_id long, day date")
    sinks.replace_days(table, path, day[0], dt.date(2026, 3, 6))
    sinks.replace_days(table.where("run_id = 2").withColumn("run_id", F.lit(9).cast("long")), path, day[1], day[4])
    sinks.replace_days(table.where("run_id = 99"), path, day[3], day[4])
    assert _rows(spark.read.schema(table.schema).parquet(path)) == [(0, day[0]), (4, day[4]), (9, day[2])]


def test_stored_runs_are_replaced_alone_and_share_folders(spark):
    path = tempfile.mkdtemp(prefix="runs-") + "/table"
    lines = spark.range(200).selectExpr("id run_id", "explode(sequence(0L, 2L)) line_no", "'old' line")
    sinks.replace_runs(lines, lines.select("run_id").distinct(), path, buckets=4)
    again = lines.where("run_id < 5 and line_no < 2").withColumn("line", F.lit("new"))
    sinks.replace_runs(again, again.select("run_id").distinct(), path, buckets=4)
    stored = spark.read.parquet(path).select("run_id", "line_no", "line")
    assert _rows(stored) == _rows(lines.where("run_id >= 5").union(again))
    assert len([name for name in os.listdir(path) if "=" in name]) == 4


def test_publishing_many_runs_makes_few_folders(spark, next_session):
    root = sf_dir("odd")
    published = jobs.publish_baselines(spark, root).count()
    folders = [name for name in os.listdir(store_dir(spark, "baseline_store", root)) if "=" in name]
    assert len(folders) <= 64 < published


def test_current_messages_follow_policies_and_stay_one_per_target(spark):
    root = sf_dir("odd")
    first, second = _rows(jobs.notify_runs(spark, root)), _rows(jobs.notify_runs(spark, root))
    stored = spark.read.parquet(store_dir(spark, "current_messages", root))
    assert [r[:5] for r in first] == [r[:5] for r in second] == [r[:5] for r in _rows(stored)]
    assert len({r[:3] for r in first}) == len(first) > 10
    assert all(0 < len(r[5].encode()) <= 65_536 for r in first)
    allowed = {r.run_id: (r.surface, r.state) for r in jobs.enforce_policies(spark, root).where("should_post").collect()}
    created = {r.run_id: (r.created_at, r.run_id) for r in jobs.normalize_runs(spark, root).collect()}
    assert all(allowed[run] == (surface, state) for _, surface, _, run, state, _ in first)
    # No due run of the same target came later.
    target = {r.run_id: r.target for r in jobs.route_notifications(spark, root).collect()}
    repo = {r.run_id: r.repo for r in jobs.normalize_runs(spark, root).collect()}
    latest = {}
    for run, (surface, _) in allowed.items():
        key = (repo[run], surface, target[run])
        latest[key] = max(latest.get(key, created[run]), created[run])
    assert {r[:3]: r[3] for r in first} == {key: run for key, (_, run) in latest.items()}
