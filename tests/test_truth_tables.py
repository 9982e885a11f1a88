"""Verdicts, gate, routing, pull request choice, outbox validation and the upsert rule."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from logdelta.operators import notifications as notes
from logdelta.operators import verdicts

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_verdict_states(spark):
    runs = spark.createDataFrame([(i,) for i in range(1, 6)], "run_id long")
    resolved = spark.createDataFrame(
        [(1, None), (2, 10), (3, 10), (4, 10), (5, 10)], "run_id long, baseline_run_id long"
    )
    summaries = spark.createDataFrame(
        # total, significant, suppressed, has a significant regression row
        [(2, 5, 0, 5, False), (3, 4, 2, 2, True), (4, 3, 1, 2, False), (5, 0, 0, 0, False)],
        "run_id long, total_changes long, significant_changes long, suppressed_changes long, has_regression boolean",
    )
    got = {r.run_id: r for r in verdicts.run_verdicts(runs, resolved, summaries).collect()}
    assert (got[1].state, got[1].total_changes, got[1].significant_changes, got[1].regression) == ("cold-start", 0, 0, False)
    assert got[2].state == "clean" and got[2].total_changes == 5
    assert got[3].state == "regression" and got[3].regression
    assert got[4].state == "drift"
    assert got[5].state == "clean" and got[5].total_changes == 0


@pytest.mark.parametrize(
    "fail_on, expected",
    [
        ("none", {"cold-start": 0, "clean": 0, "drift": 0, "regression": 0}),
        ("significant", {"cold-start": 0, "clean": 0, "drift": 2, "regression": 2}),
        ("regression", {"cold-start": 0, "clean": 0, "drift": 0, "regression": 2}),
    ],
)
def test_gate(spark, fail_on, expected):
    v = spark.createDataFrame([(i, s) for i, s in enumerate(expected)], "run_id long, state string")
    got = {r.state: r.exit_code for r in verdicts.gate_runs(v, fail_on).collect()}
    assert got == expected


@pytest.mark.parametrize(
    "level, fires",
    [
        ("never", {"cold-start": False, "clean": False, "drift": False, "regression": False}),
        ("regression", {"cold-start": False, "clean": False, "drift": False, "regression": True}),
        ("significant", {"cold-start": False, "clean": False, "drift": True, "regression": True}),
        ("always", {"cold-start": True, "clean": True, "drift": True, "regression": True}),
    ],
)
def test_routing_levels(spark, level, fires):
    states = list(fires)
    v = spark.createDataFrame([(i, s) for i, s in enumerate(states)], "run_id long, state string")
    runs = spark.createDataFrame([(i, 7, "abc") for i in range(len(states))], "run_id long, pr_number long, head_sha string")
    got = {r.run_id: r for r in verdicts.route_notifications(v, runs, pr_level=level, commit_level="never").collect()}
    assert {states[i]: r.should_post for i, r in got.items()} == fires
    assert all(r.surface == "pr" and r.target == "7" and r.level == level for r in got.values())


def test_routing_commit_and_no_target(spark):
    v = spark.createDataFrame([(1, "regression"), (2, "regression")], "run_id long, state string")
    runs = spark.createDataFrame([(1, None, "sha1"), (2, None, None)], "run_id long, pr_number long, head_sha string")
    got = {r.run_id: r for r in verdicts.route_notifications(v, runs, commit_level="regression").collect()}
    assert (got[1].surface, got[1].target, got[1].should_post) == ("commit", "sha1", True)
    assert (got[2].target, got[2].should_post) == (None, False)


def test_pull_request_choice(spark):
    runs = spark.createDataFrame(
        [(1, "o/r", "s1"), (2, "o/r", "s2"), (3, "o/r", "s3"), (4, "o/x", "s1"), (5, "o/r", None)],
        "run_id long, repo string, head_sha string",
    )
    prs = spark.createDataFrame(
        [
            (10, "o/r", "closed", "s1", 0), (11, "o/r", "open", "s1", 5), (12, "o/r", "open", "s1", 3),
            (20, "o/r", "closed", "s2", 2), (21, "o/r", "closed", "s2", 1),
            (30, "o/r", "open", "S3", 0),
        ],
        "number long, repo string, state string, head_sha string, list_pos int",
    )
    got = {r.run_id: r.pr_number for r in notes.resolve_pull_requests(runs, prs).collect()}
    assert got == {1: 12, 2: 21, 3: None, 4: None, 5: None}


def _outbox_row(run_id, body, **kw):
    row = dict(
        run_id=run_id, surface="pr", target="7", created_at=T0, body=body, head_sha="sha", should_post=None,
        context_version="1", size_bytes=None, digest=None,
    )
    row.update(kw)
    return row


OUTBOX_SCHEMA = (
    "run_id long, surface string, target string, created_at timestamp, body string, head_sha string, "
    "should_post boolean, context_version string, size_bytes long, digest string"
)


def test_outbox_reasons(spark):
    ok_body = "all good"
    rows = [
        _outbox_row(1, "a"),  # run 1 is a push
        _outbox_row(99, "b"),  # no such run
        _outbox_row(2, "c", size_bytes=1048577),
        _outbox_row(2, "d", digest="0" * 64),
        _outbox_row(2, "é" * 32768 + "x"),  # 65,537 bytes of two-byte text, made up for the test
        _outbox_row(2, "e", should_post=False),
        _outbox_row(2, "f", head_sha="other"),
        _outbox_row(3, "g"),  # run 3 has no pull request
        _outbox_row(2, ok_body, digest=hashlib.sha256(ok_body.encode()).hexdigest()),
        _outbox_row(2, "é" * 32768),  # exactly 65,536 bytes, accepted
        _outbox_row(2, "h", should_post=True),
    ]
    outbox = spark.createDataFrame([tuple(r.values()) for r in rows] + [tuple(rows[0].values())], OUTBOX_SCHEMA)
    runs = spark.createDataFrame(
        [(1, "push", "ci", ".ci/workflows/ci.yml", "sha"), (2, "pull_request", "ci", ".ci/workflows/ci.yml", "sha"),
         (3, "pull_request", "ci", ".ci/workflows/ci.yml", "sha")],
        "run_id long, event string, workflow_name string, workflow_path string, head_sha string",
    )
    run_prs = spark.createDataFrame([(1, 7), (2, 7), (3, None)], "run_id long, pr_number long")
    got = notes.validate_outbox(outbox, runs, run_prs).collect()
    assert len(got) == len(rows)
    by_body = {r.body: (r.reject_reason, r.pr_number) for r in got}
    assert by_body["a"] == ("not_pull_request", None)
    assert by_body["b"] == ("not_pull_request", None)
    assert by_body["c"][0] == "too_large"
    assert by_body["d"][0] == "digest_mismatch"
    assert by_body["é" * 32768 + "x"][0] == "body_too_long"
    assert by_body["e"][0] == "not_requested"
    assert by_body["f"][0] == "sha_mismatch"
    assert by_body["g"][0] == "no_pull_request"
    assert by_body[ok_body] == (None, 7)
    assert by_body["é" * 32768] == (None, 7)
    assert by_body["h"] == (None, 7)
    sha = {r.body: r.body_sha256 for r in got}[ok_body]
    assert sha == hashlib.sha256(ok_body.encode()).hexdigest()


@pytest.mark.parametrize(
    "expected, match",
    [("ci", True), ("ci.yml", True), (".ci/workflows/ci.yml", True), ("deploy", False)],
)
def test_expected_workflow(spark, expected, match):
    outbox = spark.createDataFrame([tuple(_outbox_row(2, "x").values())], OUTBOX_SCHEMA)
    runs = spark.createDataFrame(
        [(2, "pull_request", "ci", ".ci/workflows/ci.yml", "sha")],
        "run_id long, event string, workflow_name string, workflow_path string, head_sha string",
    )
    run_prs = spark.createDataFrame([(2, 7)], "run_id long, pr_number long")
    reason = notes.validate_outbox(outbox, runs, run_prs, expected).collect()[0].reject_reason
    assert reason == (None if match else "wrong_workflow")


def test_upsert_rules(spark):
    existing = spark.createDataFrame(
        [
            (1, "pr", "1", 10, T0, "old"),
            (2, "pr", "2", 10, T0, "kept on tie with an older id"),
            (3, "pr", "2", 10, T0, "greater id wins"),
            (4, "pr", "3", 10, T0, "beaten by incoming tie"),
            (5, "pr", "4", 10, T0, "only existing"),
        ],
        "message_id long, surface string, target string, run_id long, created_at timestamp, body string",
    )
    later = T0 + dt.timedelta(hours=1)
    incoming = spark.createDataFrame(
        [("pr", "1", 11, later, "new"), ("pr", "3", 10, T0, "incoming tie"), ("pr", "5", 12, T0, "only incoming")],
        "surface string, target string, run_id long, created_at timestamp, body string",
    )
    got = {r.target: (r.body, r.source) for r in notes.upsert_notifications(existing, incoming).collect()}
    assert got == {
        "1": ("new", "incoming"),
        "2": ("greater id wins", "existing"),
        "3": ("incoming tie", "incoming"),
        "4": ("only existing", "existing"),
        "5": ("only incoming", "incoming"),
    }
    replayed = notes.upsert_notifications(existing, incoming.unionByName(incoming))
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, notes.upsert_notifications(existing, incoming).collect()))
    assert replayed.groupBy("surface", "target").count().where(F.col("count") > 1).count() == 0
