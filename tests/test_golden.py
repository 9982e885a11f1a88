"""Known results: template ids, divergences, classification, ranking and entropies."""

import math

import pytest
from pyspark.sql import functions as F

from logdelta.config import Options
from logdelta.operators import changes, deltas, sequences
from logdelta.operators.templates import extract_templates

OPTS = Options()


def _pair_frames(spark, counts, errors=()):
    """Baseline run 1 and changed run 2 with the given {template: (baseline, changed)} counts."""
    rows = []
    for t, (b, c) in counts.items():
        for run, n in ((1, b), (2, c)):
            if n:
                rows.append((run, f"id-{t}", n, f"template {t}", t in errors))
    profiles = spark.createDataFrame(rows, "run_id long, template_id string, n long, template string, is_error boolean")
    stats = profiles.groupBy("run_id").agg(F.sum("n").alias("lines_observed"))
    resolved = spark.createDataFrame([(2, 1)], "run_id long, baseline_run_id long")
    pairs = deltas.pair_sizes(deltas.paired(resolved), stats)
    return pairs, deltas.template_deltas(pairs, profiles)


DRIFT = {"A": (80, 80), "B": (20, 0), "C": (2, 27)}
REGRESSION = {"A": (72, 72), "D": (8, 8), "E": (12, 0), "F": (0, 6)}


def test_template_id_and_masking(spark):
    df = spark.createDataFrame(
        [(1, 0, "INFO checkout completed 4812"), (1, 1, "WARN retry (attempt 3)"), (1, 2, "INFO took 30000ms\tok")],
        "run_id long, line_no long, line string",
    )
    got = {r.line_no: r for r in extract_templates(df).collect()}
    assert got[0].template == "INFO checkout completed <*>"
    assert got[0].template_id == "h:337ca52de91868db1667167ccffe7d9a"
    assert got[1].template == "WARN retry (attempt <*>"
    assert got[2].template == "INFO took <*>\tok"


def test_error_flag_whole_words(spark):
    lines = ["ERROR x", "[ERROR] x", "ERROR: x", "x FATAL", "PANIC!", "error: x", "Error: x", "0 errors", "ERRORS_LOG=1", "xCRITICAL"]
    df = spark.createDataFrame([(1, i, s) for i, s in enumerate(lines)], "run_id long, line_no long, line string")
    flags = [r.is_error for r in extract_templates(df).orderBy("line_no").collect()]
    assert flags == [True, True, True, True, True, False, False, False, False, False]


@pytest.mark.parametrize(
    "counts, errors, kl, js",
    [
        (DRIFT, (), 0.713200989366, 0.152622348426),
        (REGRESSION, ("E", "F"), 0.270343234794, 0.066545155883),
        ({"A": (72, 72), "D": (8, 8), "E": (12, 12)}, ("E",), 0.0, 0.0),
    ],
)
def test_divergences(spark, counts, errors, kl, js):
    pairs, d = _pair_frames(spark, counts, errors)
    row = deltas.divergences(pairs, d, OPTS.smoothing).collect()[0]
    assert row.kl_divergence == pytest.approx(kl, abs=1e-12)
    assert row.js_divergence == pytest.approx(js, abs=1e-12)
    assert row.stability_score == pytest.approx(1 - js, abs=1e-12)


def test_drift_ranking(spark):
    _, d = _pair_frames(spark, DRIFT)
    ranked = changes.rank_changes(changes.classify_changes(d, OPTS)).orderBy("rank").collect()
    assert [(r.template_id, r.kind, r.severity, r.polarity) for r in ranked] == [
        ("id-B", "vanished_template", "medium", None),
        ("id-C", "frequency_shift", "medium", None),
    ]
    assert ranked[0].significance == pytest.approx(0.196078431373, abs=1e-12)
    assert ranked[1].significance == pytest.approx(0.232728605461, abs=1e-12)


def test_regression_ranking(spark):
    _, d = _pair_frames(spark, REGRESSION, errors=("E", "F"))
    ranked = changes.rank_changes(changes.classify_changes(d, OPTS)).orderBy("rank").collect()
    assert [(r.template_id, r.kind, r.severity, r.polarity) for r in ranked] == [
        ("id-F", "new_error_pattern", "high", "regression"),
        ("id-E", "resolved_pattern", "high", "recovery"),
    ]
    assert ranked[0].significance == pytest.approx(0.556279069767, abs=1e-12)
    assert ranked[1].significance == pytest.approx(0.561739130435, abs=1e-12)


def test_descriptions(spark):
    _, d = _pair_frames(spark, REGRESSION, errors=("E", "F"))
    described = changes.describe_changes(changes.rank_changes(changes.classify_changes(d, OPTS))).orderBy("rank").collect()
    assert described[0].summary == 'New error: "template F" — 7.0% of changed'
    assert described[0].evidence == ["appears 6x on changed, absent on baseline"]
    assert described[1].summary == 'Resolved error: "template E" — was 13.0% of baseline'
    _, d2 = _pair_frames(spark, DRIFT)
    shift = [r for r in changes.describe_changes(changes.rank_changes(changes.classify_changes(d2, OPTS))).collect() if r.kind == "frequency_shift"][0]
    assert shift.summary == 'Frequency shift: "template C" 2.0% → 25.2%'
    assert shift.evidence == ["2x → 27x"]


@pytest.mark.parametrize(
    "counts, entropy",
    [
        ((55, 18), 0.805804911348),
        ((48, 25), 0.927158739990),
        ((25, 1), 0.235193381819),
        ((55, 8, 7), 0.963193464113),
        ((58, 7, 5), 0.828939836284),
        ((4, 3), 0.985228136034),
        ((9,), 0.0),
    ],
)
def test_branching_entropy(spark, counts, entropy):
    rows = [(1, i * 10, "src", f"dst{j}") for j, n in enumerate(counts) for i in range(n)]
    ngrams = spark.createDataFrame(rows, "run_id long, line_no long, src string, dst string")
    t = sequences.transition_probabilities(ngrams)
    e = sequences.branching_entropy(t).collect()[0]
    assert e.n_out == sum(counts)
    assert e.entropy_bits == pytest.approx(entropy, abs=1e-12)
    first = [r for r in t.collect() if r.dst == "dst0"][0]
    assert first.probability == pytest.approx(counts[0] / sum(counts), abs=1e-15)
    assert math.copysign(1.0, e.entropy_bits) > 0 or e.entropy_bits != 0.0
