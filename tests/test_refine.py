"""Template refinement: constant masked values come back, varying words are masked."""

import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logdelta.config import Options
from logdelta.operators.refine import constant_positions, refine_templates
from logdelta.operators.templates import extract_templates
from logdelta.plans.context import RunDiff

from .conftest import sf_dir


def _lines(spark, rows):
    return spark.createDataFrame(rows, "run_id BIGINT, line_no BIGINT, ts TIMESTAMP, line STRING")


def _refined(spark, rows, runs, min_variants=4):
    templated = extract_templates(_lines(spark, rows))
    run_df = spark.createDataFrame(runs, "run_id BIGINT, workflow_id BIGINT")
    out = refine_templates(templated, run_df, min_variants)
    return {(r.run_id, r.line_no): (r.template, r.is_error) for r in out.collect()}


def test_values_of_lines_are_compared_without_sorting_them(spark):
    rows = [(1, 0, None, "port 80 took 5s"), (1, 1, None, "port 80 took 7s")]
    found = constant_positions(extract_templates(_lines(spark, rows)), spark.createDataFrame([(1, 10)], "run_id BIGINT, workflow_id BIGINT"))
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r.pos for r in found.collect()] == [2]


def test_values_are_learned_from_lines_as_delivered(spark):
    runs = spark.createDataFrame([(1, 10)], "run_id BIGINT, workflow_id BIGINT")

    def found(*rows):
        return [r.pos for r in constant_positions(extract_templates(_lines(spark, [(1, n, None, line) for n, line in rows])), runs).collect()]

    # A replayed line is still one line.
    assert found((0, "port 80"), (0, "port 80")) == []
    # A token that reads like a mask stands in a mask's place.
    assert found((0, "a <*> took 5s"), (1, "a 7 took 5s")) == [6]


def test_constant_value_restored_and_varying_value_kept_masked(spark):
    rows = [
        (1, 0, None, "timeout after 30000ms"),
        (1, 1, None, "timeout after 30000ms"),
        (2, 0, None, "timeout after 30000ms"),
        (1, 2, None, "took 5s"),
        (2, 1, None, "took 7s"),
        (3, 0, None, "single 42"),
    ]
    got = _refined(spark, rows, [(1, 10), (2, 10), (3, 10)])
    assert got[(1, 0)][0] == "timeout after 30000ms"
    assert got[(1, 2)][0] == "took <*>"
    # one line is not enough evidence that a value never varies
    assert got[(3, 0)][0] == "single <*>"


def test_word_position_masked_when_enough_templates_differ_only_there(spark):
    names = ["alder", "cinder", "zephyr", "nettle"]
    rows = [(1, i, None, f"INFO step {n}  started\t") for i, n in enumerate(names)]
    rows += [(1, 10 + i, None, f"ERROR step {n} failed") for i, n in enumerate(names[:3])]
    got = _refined(spark, rows, [(1, 7)])
    # whitespace, tabs included, stays as it was
    assert {got[(1, i)][0] for i in range(4)} == {"INFO step <*>  started\t"}
    # three variants are below the floor of four
    assert {got[(1, 10 + i)][0] for i in range(3)} == {f"ERROR step {n} failed" for n in names[:3]}
    assert all(got[(1, 10 + i)][1] for i in range(3))


def test_level_word_never_masked_and_workflows_learn_apart(spark):
    levels = ["INFO", "WARN", "DEBUG", "ERROR"]
    rows = [(1, i, None, f"{lv} ready") for i, lv in enumerate(levels)]
    rows += [(2, i, None, f"job {n} done") for i, n in enumerate(["a", "b", "c", "d"])]
    rows += [(3, 0, None, "job e done")]
    got = _refined(spark, rows, [(1, 1), (2, 2), (3, 3)])
    assert [got[(1, i)][0] for i in range(4)] == [f"{lv} ready" for lv in levels]
    assert got[(1, 3)][1] is True
    assert {got[(2, i)][0] for i in range(4)} == {"job <*> done"}
    # workflow 3 has its own dictionary, with a single template
    assert got[(3, 0)][0] == "job e done"


def test_lists_of_different_length_share_a_template_in_any_order(spark):
    files = ["ash", "birch", "cedar", "elm"]
    lines = [f"copied {a} {b}" for a in files for b in files] + [f"copied {a} {b} {c} to disk" for a in files for b in files for c in files]
    lines += [f"copied {a} {b} {c}" for a in files for b in files for c in files] + ["moved 1 2", "moved 3 4"]
    for order in (lines, lines[::-1]):
        got = _refined(spark, [(1, i, None, line) for i, line in enumerate(order)], [(1, 7)])
        found = {line: got[1, i][0] for i, line in enumerate(order)}
        assert found["copied ash birch"] == found["copied elm ash cedar"] == "copied <*>"
        # Lists of a single length stay as they are.
        assert (found["copied ash ash elm to disk"], found["moved 1 2"]) == ("copied <*> <*> <*> to disk", "moved <*> <*>")


def test_lines_without_run_record_keep_first_pass_template(spark):
    rows = [(1, 0, None, "x 1"), (1, 1, None, "x 1"), (99, 0, None, "x 1"), (1, 2, None, "")]
    got = _refined(spark, rows, [(1, 5)])
    assert got[(1, 0)][0] == "x 1"
    assert got[(99, 0)][0] == "x <*>"
    assert got[(1, 2)][0] == ""


def test_result_ignores_input_order(spark):
    words = ["red", "green", "blue", "cyan", "pink"]
    rows = [(r, i, None, f"color {w} id={r * 10 + i} ok") for r in (1, 2) for i, w in enumerate(words)]
    runs = [(1, 4), (2, 4)]
    a = _refined(spark, rows, runs)
    templated = extract_templates(_lines(spark, list(reversed(rows))).repartition(7, F.rand(3)))
    run_df = spark.createDataFrame(runs, "run_id BIGINT, workflow_id BIGINT")
    b = {(r.run_id, r.line_no): (r.template, r.is_error) for r in refine_templates(templated, run_df).collect()}
    assert a == b
    assert {t for t, _ in a.values()} == {"color <*> <*> ok"}


def test_refined_comparison_covers_every_run_and_only_merges_templates(spark):
    root = sf_dir("sf0.001")
    first = RunDiff.load(spark, root)
    refined = RunDiff.load(spark, root, Options(refine_templates=True))
    runs_a = sorted(r.run_id for r in first.verdicts.select("run_id").collect())
    runs_b = sorted(r.run_id for r in refined.verdicts.select("run_id").collect())
    assert runs_a == runs_b
    a = {r.run_id: (r.lines_observed, r.unique_templates) for r in first.stats.collect()}
    b = {r.run_id: (r.lines_observed, r.unique_templates) for r in refined.stats.collect()}
    assert a.keys() == b.keys()
    assert all(b[k][0] == a[k][0] and b[k][1] <= a[k][1] for k in a)
    assert sum(v[1] for v in b.values()) < sum(v[1] for v in a.values())


def _brute_force(rows, workflow_of, min_variants):
    """The refinement rules written out directly in Python over all lines at once."""
    token_edge = re.compile(r"(?<=\S)(?=\s)|(?<=\s)(?=\S)")
    level = re.compile(r"(?i)^[\[\(<]*(TRACE|DEBUG|INFO|NOTICE|WARN|WARNING|ERROR|FATAL|CRITICAL|PANIC)[\]\)>:,;.]*$")
    first = {k: re.sub(r"(?<!\S)\S*[0-9]\S*", "<*>", line) for k, line in rows.items()}
    values = defaultdict(list)
    for k, line in rows.items():
        wf = workflow_of[k[0]]
        for i, (t, v) in enumerate(zip(token_edge.split(first[k]), token_edge.split(line))):
            if t == "<*>":
                values[(wf, first[k], i)].append(v)
    step1 = {}
    for k in rows:
        wf = workflow_of[k[0]]
        toks = token_edge.split(first[k])
        for i, t in enumerate(toks):
            vs = values.get((wf, first[k], i))
            if t == "<*>" and len(vs) >= 2 and len(set(vs)) == 1:
                toks[i] = vs[0]
        step1[(wf, first[k])] = toks
    variants = Counter()
    for (wf, _), toks in step1.items():
        for i, t in enumerate(toks):
            if re.search(r"\S", t) and not re.search("[0-9]", t) and t != "<*>" and not level.match(t):
                variants[(wf, i, tuple(toks[:i]) + ("<*>",) + tuple(toks[i + 1 :]))] += 1
    final = {}
    for (wf, tmpl), toks in step1.items():
        out = list(toks)
        for i, t in enumerate(toks):
            key = (wf, i, tuple(toks[:i]) + ("<*>",) + tuple(toks[i + 1 :]))
            if variants.get(key, 0) >= min_variants:
                out[i] = "<*>"
        final[(wf, tmpl)] = "".join(out)
    short = {key: re.sub(r"(?<!\S)<\*>(\s+<\*>)+(?!\S)", "<*>", text) for key, text in final.items()}
    lengths = defaultdict(set)
    for key, text in final.items():
        lengths[key[0], short[key]].add(text)
    final = {key: short[key] if len(lengths[key[0], short[key]]) > 1 else text for key, text in final.items()}
    return {k: final[(workflow_of[k[0]], first[k])] for k in rows}


WORDS = ["INFO", "ERROR:", "step", "alder", "cinder", "kelp", "wren", "done", "x1", "42", "30000ms", "a-7", "ok"]
SPACES = [" ", " ", "  ", "\t"]


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 4),
            st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SPACES)), min_size=1, max_size=4),
        ),
        min_size=1,
        max_size=30,
    ),
    st.integers(2, 4),
)
def test_refinement_equals_brute_force(spark, lines, min_variants):
    rows = {}
    for n, (run, words) in enumerate(lines):
        rows[(run, n)] = "".join(w + s for w, s in words).rstrip(" ")
    workflow_of = {1: 1, 2: 1, 3: 2, 4: 2}
    expected = _brute_force(rows, workflow_of, min_variants)
    got = _refined(
        spark,
        [(run, n, None, line) for (run, n), line in rows.items()],
        list(workflow_of.items()),
        min_variants,
    )
    assert {k: t for k, (t, _) in got.items()} == expected


def test_judging_some_runs_gives_the_refined_verdicts_of_all(spark):
    root, options = sf_dir("sf0.001"), Options(refine_templates=True)
    whole = RunDiff.load(spark, root, options)
    some = whole.runs.where("run_id % 5 = 0").select("run_id")
    part = RunDiff(whole.log_lines, whole.workflow_runs, whole.artifacts, options, probe_runs=some)
    expected = sorted(map(tuple, whole.verdicts.join(some, "run_id", "left_semi").collect()))
    assert sorted(map(tuple, part.verdicts.collect())) == expected and expected
