"""Streams end with the same rows as the batch jobs, also across a stop and restart."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logdelta.operators.templates import extract_templates
from logdelta.plans import jobs
from logdelta.streaming import ingest, notifications, run_diffs, window_diffs
from logdelta.tables import Tables

from .conftest import sf_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _split_table(spark, root, name, order, parts, out):
    """Write table ``name`` as ``parts`` files in ``order``, one folder per file, so a
    stream can receive them one at a time."""
    df = getattr(Tables(spark, root), name).withColumn("_k", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(out, f"part-{i}")
        df.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(paths, upto, into, name):
    folder = os.path.join(into, name)
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(folder, f"{i}-{f}")):
                os.link(os.path.join(p, f), os.path.join(folder, f"{i}-{f}"))
    return into


def test_stream_ingest_equals_batch_across_restart(spark):
    # The newest lines arrive first.
    root = sf_dir("odd")
    scratch = tempfile.mkdtemp(prefix="stream-ingest-")
    paths = _split_table(spark, root, "log_lines", [F.desc("ingested_at"), "run_id", "line_no"], 3, os.path.join(scratch, "parts"))
    src = os.path.join(scratch, "src")
    out = os.path.join(scratch, "out")
    ingest.ingest_stream(spark, _stage(paths, 2, src, "log_lines"), out, max_files_per_trigger=1)
    ingest.ingest_stream(spark, _stage(paths, 3, src, "log_lines"), out, max_files_per_trigger=1)
    got = ingest.ingested_lines(spark, out)
    assert _rows(got) == _rows(jobs.ingest_log_lines(spark, root))
    assert got.count() == got.select("run_id", "line_no").distinct().count()


def test_stream_notifications_equal_upsert(spark):
    root = sf_dir("odd")
    scratch = tempfile.mkdtemp(prefix="stream-notes-")
    paths = _split_table(spark, root, "outbox", ["created_at", "run_id"], 3, os.path.join(scratch, "parts"))
    src = os.path.join(scratch, "src")
    t = Tables(spark, root)
    for name in ("workflow_runs", "pull_requests", "posted_messages"):
        getattr(t, name).write.parquet(os.path.join(src, name))
    out = os.path.join(scratch, "out")
    notifications.notification_stream(spark, _stage(paths, 1, src, "outbox"), out, max_files_per_trigger=1)
    notifications.notification_stream(spark, _stage(paths, 3, src, "outbox"), out, max_files_per_trigger=1)
    versions = {r.bucket: r.version for r in spark.read.parquet(os.path.join(out, "current", "batch_id=2")).collect()}
    assert min(versions.values()) == 0 < max(versions.values())  # buckets without new messages were left
    # a replayed upload of everything changes nothing
    notifications.notification_stream(spark, _stage(paths + paths[:1], 3, src, "outbox"), out)
    assert _rows(notifications.current_notifications(spark, src, out)) == _rows(jobs.upsert_notifications(spark, root))


def test_stream_run_diffs_equal_batch(spark):
    root = sf_dir("sf0.001")
    scratch = tempfile.mkdtemp(prefix="stream-runs-")
    paths = _split_table(spark, root, "workflow_runs", ["created_at", "run_id", "run_attempt"], 3, os.path.join(scratch, "parts"))
    src = os.path.join(scratch, "src")
    t = Tables(spark, root)
    for name in ("log_lines", "artifacts"):
        getattr(t, name).write.parquet(os.path.join(src, name))
    out = os.path.join(scratch, "out")
    run_diffs.run_diff_stream(spark, _stage(paths, 2, src, "workflow_runs"), out, max_files_per_trigger=1)
    run_diffs.run_diff_stream(spark, _stage(paths, 3, src, "workflow_runs"), out, max_files_per_trigger=1)
    assert _rows(run_diffs.streamed_verdicts(spark, out)) == _rows(jobs.run_verdicts(spark, root))
    index = spark.read.parquet(os.path.join(out, "baseline_store", "index"))
    stored = spark.read.parquet(os.path.join(out, "baseline_store", "logs")).groupBy("run_id").agg(F.count("*").alias("n_lines"))
    assert _rows(stored) == _rows(index.select("run_id", "n_lines"))


def test_stream_run_diffs_need_no_logs_of_earlier_runs(spark):
    root = sf_dir("sf0.001")
    scratch = tempfile.mkdtemp(prefix="stream-memory-")
    paths = _split_table(spark, root, "workflow_runs", ["created_at", "run_id", "run_attempt"], 2, os.path.join(scratch, "parts"))
    src, out, t = os.path.join(scratch, "src"), os.path.join(scratch, "out"), Tables(spark, root)
    t.artifacts.write.parquet(os.path.join(src, "artifacts"))
    early = spark.read.parquet(paths[0]).select("run_id").distinct()
    t.log_lines.join(early, "run_id", "left_semi").write.parquet(os.path.join(src, "log_lines"))
    run_diffs.run_diff_stream(spark, _stage(paths, 1, src, "workflow_runs"), out)
    # This folder takes the place of the first: only logs of later runs are left.
    t.log_lines.join(early, "run_id", "left_anti").write.parquet(os.path.join(src, "log_lines.parquet"))
    run_diffs.run_diff_stream(spark, _stage(paths, 2, src, "workflow_runs"), out)
    assert _rows(run_diffs.streamed_verdicts(spark, out)) == _rows(jobs.run_verdicts(spark, root))


def _plain_window_diffs(lines, size, lateness):
    """Windows of lines in arrival order, by one loop."""
    counts, largest, seen = Counter(), None, set()
    for ingested, run, no, ts, line in sorted(lines, key=lambda x: x[:3]):
        if (run, no) in seen or ts is None or (largest and ts < largest - lateness):
            continue
        seen.add((run, no))
        largest = max(largest or ts, ts)
        start = ts - (ts - dt.datetime(1970, 1, 1)) % size
        counts[start, line] += 1
    found, first = [], min(w for w, _ in counts)
    for window, line in {(w + n * size, line) for w, line in counts for n in (0, 1)}:
        if window > first and window + size <= largest - lateness:
            before, now = counts[window - size, line], counts[window, line]
            found.append((window, line, before, now, now - before))
    return sorted(found)


@pytest.mark.parametrize("size, hours, parts", [("1 day", 24, 1), ("1 day", 24, 4), ("6 hours", 6, 3)])
def test_window_diffs_do_not_depend_on_micro_batches(spark, size, hours, parts):
    rng, begin = random.Random(8), dt.datetime(2026, 3, 1)
    lines = []
    for n in range(900):
        arrival = begin + dt.timedelta(minutes=n // 3 * 40)  # three lines at a time
        ts = None if n % 50 == 0 else arrival - dt.timedelta(hours=rng.choice([0, 0, 0, 1, 20, 47, 48, 49, 90]))
        if not 300 < n < 420:  # windows without lines
            lines.append((arrival, rng.randrange(5), n, ts, rng.choice("abc")))
    lines += rng.sample(lines, 40)  # replays
    table = spark.createDataFrame(lines, "ingested_at timestamp, run_id long, line_no long, ts timestamp, line string")
    scratch = tempfile.mkdtemp(prefix="stream-cuts-")
    table.write.parquet(os.path.join(scratch, "whole", "log_lines"))
    paths = _split_table(spark, os.path.join(scratch, "whole"), "log_lines", ["ingested_at", "run_id", "line_no"], parts, os.path.join(scratch, "parts"))
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    for upto in {max(parts - 1, 1), parts}:  # with a stop before the last part
        window_diffs.window_diff_stream(spark, _stage(paths, upto, src, "log_lines"), out, "2 days", size, max_files_per_trigger=1)
    names = {r.template_id: r.template for r in extract_templates(table).select("template_id", "template").distinct().collect()}
    got = [(r[0], names[r[1]], *r[2:]) for r in window_diffs.streamed_window_diffs(spark, out).collect()]
    assert sorted(got) == _plain_window_diffs(lines, dt.timedelta(hours=hours), dt.timedelta(days=2))


def test_stream_window_diffs_equal_closed_days_of_batch(spark):
    root = sf_dir("sf0.001")
    scratch = tempfile.mkdtemp(prefix="stream-windows-")
    out = os.path.join(scratch, "out")
    window_diffs.window_diff_stream(spark, root, out, "3 days")
    got = window_diffs.streamed_window_diffs(spark, out)
    max_ts = Tables(spark, root).log_lines.agg(F.max("ts")).collect()[0][0]
    closed_before = max_ts - dt.timedelta(days=3)
    batch = jobs.daily_template_diffs(spark, root).where(F.col("window_start") + F.expr("INTERVAL 1 DAY") <= F.lit(closed_before))
    assert got.count() > 0
    assert _rows(got) == _rows(batch)
