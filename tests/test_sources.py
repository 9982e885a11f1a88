"""Readers: line cleaning, run records, zipped logs and stored reports, including bad inputs."""

import datetime as dt
import io
import json
import zipfile
from pyspark.sql import functions as F
from logdelta.sources import lines, runs

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_clean_lines_drops_replays_and_one_cr(spark):
    raw = spark.createDataFrame(
        [
            (1, 0, T0, "a\r", T0), (1, 0, T0, "a\r", T0), (1, 1, None, "b\r\r", T0), (1, 2, T0, "", T0),
            (1, 5, T0, " tab\there  ", T0), (2, 0, T0, "ünïcode ✓", T0),
        ],
        "run_id long, line_no long, ts timestamp, line string, ingested_at timestamp",
    )
    got = {(r.run_id, r.line_no): r.line for r in lines.ingest_log_lines(raw).collect()}
    assert got == {(1, 0): "a", (1, 1): "b\r", (1, 2): "", (1, 5): " tab\there  ", (2, 0): "ünïcode ✓"}


RAW_RUN_SCHEMA = (
    "run_id long, run_attempt int, repo string, workflow_id long, workflow_name string, workflow_path string, "
    "event string, payload string, conclusion string, build_status string, created_at timestamp, "
    "updated_at timestamp, run_url string"
)


def test_normalize_runs(spark):
    pr = json.dumps({"number": 26, "pull_request": {"base": {"ref": "main"}, "head": {"ref": "feat/x", "sha": "abc"}}})
    push = json.dumps({"ref": "refs/heads/release/2.x", "after": "def"})
    tag = json.dumps({"ref": "refs/tags/v1", "after": "fed"})
    later = T0 + dt.timedelta(hours=1)
    rows = [
        (1, 1, "o/r", 5, "ci", "p", " Pull_Request", pr, "FAILURE ", " success", T0, T0, "u"),
        (1, 2, "o/r", 5, "ci", "p", "pull_request", pr, " success", "green", T0, later, "u"),
        (1, 2, "o/r", 5, "ci", "p", "pull_request", pr, " success", "green", T0, later, "u"),
        (2, 1, "o/r", 5, "ci", "p", "push", push, "failure", "RED", T0, T0, "u"),
        (3, 1, "o/r", 5, "ci", "p", "push", tag, "success", None, T0, T0, "u"),
        (4, 1, "o/r", 5, "ci", "p", "schedule", '{"ref": "refs/heads/ma', "success", "weird", T0, T0, "u"),
        (5, 1, "o/r", 5, "ci", "p", "workflow_dispatch", None, None, "failure", T0, T0, "u"),
    ]
    raw = spark.createDataFrame(rows, RAW_RUN_SCHEMA)
    got = {r.run_id: r for r in runs.normalize_runs(raw).collect()}
    assert len(got) == 5
    r1 = got[1]
    assert (r1.run_attempt, r1.event, r1.conclusion, r1.build_status) == (2, "pull_request", "success", "green")
    assert (r1.head_sha, r1.branch, r1.base_branch, r1.pr_number) == ("abc", "feat/x", "main", 26)
    assert (got[2].branch, got[2].base_branch, got[2].head_sha, got[2].build_status) == ("release/2.x", "release/2.x", "def", "red")
    assert (got[3].branch, got[3].build_status, got[3].pr_number) == ("refs/tags/v1", "unknown", None)
    assert (got[4].head_sha, got[4].branch, got[4].base_branch, got[4].build_status) == (None, None, None, "unknown")
    assert (got[5].head_sha, got[5].conclusion) == (None, None)
    bad = runs.unparseable_payloads(raw).collect()
    assert [r.run_id for r in bad] == [4]


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in entries:
            z.writestr(name, data)
    return buf.getvalue()


def _whole_decode(data: bytes) -> list[str]:
    pieces = data.decode("utf-8", errors="replace").split("\n")
    if pieces and pieces[-1] == "":
        pieces.pop()
    return [p[:-1] if p.endswith("\r") else p for p in pieces]


def test_input_splits_are_not_sorted_to_find_replays(spark):
    received = spark.createDataFrame([(1, 0, None, "a", None)], "run_id long, line_no long, ts timestamp, line string, ingested_at timestamp")
    plan = lines.clean_lines(received)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.rpartition("Exchange")[2]
