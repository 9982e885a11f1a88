"""Learned noise limits against sorted lists of shares."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logdelta.operators.limits import learned_limits, unusual_changes


def test_limits_are_the_outer_twentieths_of_all_runs(spark):
    rng, rows = random.Random(9), []
    for run in range(130):
        workflow = run % 3
        if rng.random() < 0.9:
            rows.append((run, workflow, "often", rng.choice([0.1, 0.25, rng.random()])))
        if rng.random() < 0.03:
            rows.append((run, workflow, "seldom", 0.5))
    profiles = spark.createDataFrame([(r, t, s) for r, _, t, s in rows], "run_id long, template_id string, frequency double")
    runs = spark.createDataFrame([(r, r % 3) for r in range(130)], "run_id long, workflow_id long")
    got = {(r.workflow_id, r.template_id): (r.n_runs, r.low, r.high) for r in learned_limits(runs, profiles).collect()}
    for (workflow, template), found in got.items():
        n = len(range(workflow, 130, 3))
        shares = [s for _, w, t, s in rows if (w, t) == (workflow, template)]
        ordered = sorted(shares + [0.0] * (n - len(shares)))
        assert found == ((n, None, None) if template is None else (n, ordered[-(-n // 20) - 1], ordered[-(-19 * n // 20) - 1]))
    assert {(w, None) for w in range(3)} < got.keys()


def test_changes_within_the_limits_are_usual(spark):
    day = dt.datetime(2026, 5, 2)
    limits = spark.createDataFrame(
        [(1, "a", 40, 0.1, 0.3), (1, None, 40, None, None), (2, "a", 5, 0.1, 0.3), (2, None, 5, None, None)],
        "workflow_id long, template_id string, n_runs long, low double, high double",
    )
    runs = spark.createDataFrame([(1, 1, day), (2, 2, day), (3, 3, day), (4, 1, dt.datetime(2026, 4, 1))], "run_id long, workflow_id long, created_at timestamp")
    changes = [(1, "a", 0.3), (1, "b", 0.2), (1, "c", 0.0), (2, "a", 0.2), (3, "a", 0.2), (4, "a", 0.9)]
    table = spark.createDataFrame(changes, "run_id long, template_id string, current_share double").withColumns({"kind": F.lit("k"), "significant": F.lit(True)})
    got = {(r.run_id, r.template_id): (r.low, r.high, r.unusual) for r in unusual_changes(table, runs, limits, "2026-05-01T00:00:00Z", 20).collect()}
    none = (None, None, True)
    assert got == {(1, "a"): (0.1, 0.3, False), (1, "b"): (0.0, 0.0, True), (1, "c"): (0.0, 0.0, False), (2, "a"): none, (3, "a"): none}
