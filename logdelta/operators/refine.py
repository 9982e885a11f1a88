"""Per-workflow template refinement: learn which token positions really vary.

The first pass masks every token that holds a digit and keeps every other
token.  Both rules are blunt: a token such as ``30000ms`` that is the same in
every line of a template is masked although it never varies, and a word such
as a test or host name that takes many values stays literal, so every value
makes its own template.  Refinement learns from all lines of a workflow:

1. A masked position of a template is restored to its value when that value
   is the same in every line of the template (and there are at least two).
2. A word position is masked when at least ``min_variants`` templates of the
   workflow differ only in that position.  Level words (ERROR, WARN, ...) are
   never masked, so the error flag of a template never changes.
3. Lists have any length: templates of a workflow that now differ only in how many masks stand
   in a row share one template, with a single mask for the row.

Every template keeps the whitespace of its lines: a line is split into
alternating runs of whitespace and non-whitespace, which all lines of one
first-pass template share.  The refined template therefore depends only on the
workflow and the first-pass template, so the result is a small dictionary
joined back to the lines, and the outcome does not depend on input order.

The position statistics are min/max/count aggregates, which Spark combines
map-side, so a template holding a third of all lines sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import error_flag, template_id
from ..functions.text import MASK, VARIABLE_TOKEN, digest, mask_template
from ..session import run_dir
from ..sources import sinks

# Boundaries between a whitespace and a non-whitespace character.
TOKEN_BOUNDARY = r"(?<=\S)(?=\s)|(?<=\s)(?=\S)"

# A token that a mask stands for: a variable one, or one that reads like a mask itself.
MASKED_TOKEN = VARIABLE_TOKEN + r"|(?<!\S)<\*>(?!\S)"

# Words naming a log level; a token is a level word when, stripped of the
# brackets and punctuation around it, it is one of these (case-insensitive).
LEVEL_WORDS = ("TRACE", "DEBUG", "INFO", "NOTICE", "WARN", "WARNING", "ERROR", "FATAL", "CRITICAL", "PANIC")
LEVEL_TOKEN = r"(?i)^[\[\(<]*(" + "|".join(LEVEL_WORDS) + r")[\]\)>:,;.]*$"

# Two or more masks in a row.
MASK_ROW = r"(?<!\S)<\*>(\s+<\*>)+(?!\S)"

REFINED_COLUMNS = ("run_id", "line_no", "workflow_id", "base_template_id", "template", "template_id", "is_error")


def tokens(text: Column | str) -> Column:
    """Alternating whitespace and non-whitespace runs; ``array_join(tokens, '')`` is the text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(c, TOKEN_BOUNDARY, -1)


def _masked_values(lines: DataFrame) -> DataFrame:
    """One row per masked token of every line: (run_id, line_no, template_id, mask, value), where ``mask`` counts the masks of the template from 0.

    The line is searched once for just these tokens; splitting it and its template into all their tokens takes several times as long.
    """
    values = F.regexp_extract_all("line", F.lit(MASKED_TOKEN), F.lit(0))
    return lines.where(F.col("template").contains(MASK)).select("run_id", "line_no", "template_id", F.posexplode(values).alias("mask", "value"))


def constant_positions(templated: DataFrame, run_workflows: DataFrame) -> DataFrame:
    """Masked positions whose value never varies over at least two lines of the workflow.

    First and last line, min and max are first taken per run, straight from the lines, and then
    combined per workflow, which is exact because all of them combine; so lines
    never need their workflow attached, and replays of a line change nothing. Values are compared by two
    64-bit hashes: numbers are aggregated in place, while texts would have to be sorted first.
    """
    hashes = dict(zip("ab", digest("value")))
    ends = [f(h).alias(f"{name}_{h}") for h in hashes for name, f in (("min", F.min), ("max", F.max))]
    lines = [F.min("line_no").alias("first"), F.max("line_no").alias("last")]
    per_run = _masked_values(templated).withColumns(hashes).groupBy("run_id", "template_id", "mask").agg(*lines, *ends)
    combined = [f(f"{name}_{h}").alias(f"{name}_{h}") for h in hashes for name, f in (("min", F.min), ("max", F.max))]
    several = ((F.count(F.lit(1)) > 1) | F.max(F.col("first") < F.col("last"))).alias("several")
    stats = per_run.join(run_workflows, "run_id", "inner").groupBy("workflow_id", "template_id", "mask").agg(several, *combined)
    constant = stats.where("several and min_a = max_a and min_b = max_b").select("workflow_id", "template_id", "mask")
    masks = F.filter(F.transform(tokens("template"), lambda t, i: F.when(t == MASK, i)), lambda i: i.isNotNull())
    places = templated.select("template_id", "template").distinct().select("template_id", F.posexplode(masks).alias("mask", "pos"))
    return constant.join(places, ["template_id", "mask"]).select("workflow_id", "template_id", "pos")


def _replaced(rows: DataFrame, positions: DataFrame, by: Callable[[Column], Column]) -> DataFrame:
    """``rows`` (one per workflow and template) with the ``tokens`` at these ``positions`` replaced by what ``by`` gives for their index.

    A template has no more positions than a line has tokens.
    """
    chosen = positions.groupBy("workflow_id", "template_id").agg(F.collect_set("pos").alias("_chosen"))
    replaced = F.transform("tokens", lambda t, i: F.when(F.array_contains("_chosen", i), by(i)).otherwise(t))
    return rows.join(chosen, ["workflow_id", "template_id"], "left").select("workflow_id", "template_id", replaced.alias("tokens"))


def refined_dictionary(templated: DataFrame, run_workflows: DataFrame, min_variants: int = 4) -> DataFrame:
    """(workflow_id, template_id) -> refined template, id and error flag.

    ``templated`` holds first-pass lines (run_id, line_no, line, template, template_id), with or without replays;
    ``run_workflows`` maps run_id to workflow_id.  Templates are reduced to
    one row per (run, template) before they meet the run table. Each comes with any one
    of its lines, which has the value of every position that never varies.
    """
    any_line = F.first("line").alias("line")
    run_templates = templated.groupBy("run_id", "template_id").agg(any_line)
    first = run_templates.join(run_workflows, "run_id", "inner").groupBy("workflow_id", "template_id").agg(any_line)
    both = first.select("workflow_id", "template_id", tokens(mask_template("line")).alias("tokens"), tokens("line").alias("values"))
    restored = _replaced(both, constant_positions(templated, run_workflows), lambda i: F.col("values")[i])
    # One row per template, read by three branches below; written so the line-level
    # statistics behind it are computed once.
    step1 = sinks.write_table(restored, run_dir(templated.sparkSession, "restored_templates"))

    # Each word position k of a template gives the key "the template with k
    # masked"; templates sharing a key differ only at k.
    words = step1.select("workflow_id", "template_id", "tokens", F.posexplode("tokens").alias("pos", "tok")).where(
        F.col("tok").rlike(r"\S") & ~F.col("tok").rlike("[0-9]") & (F.col("tok") != MASK) & ~F.col("tok").rlike(LEVEL_TOKEN)
    )
    keyed = words.select(
        "workflow_id",
        "template_id",
        "pos",
        F.sha2(
            F.concat_ws(
                "\u0000",
                F.col("pos").cast("string"),
                F.array_join(
                    F.transform("tokens", lambda t, i: F.when(i == F.col("pos"), F.lit(MASK)).otherwise(t)), "\u0001"
                ),
            ),
            256,
        ).alias("key"),
    )
    variable_keys = (
        keyed.groupBy("workflow_id", "key")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= min_variants)
        .select("workflow_id", "key")
    )
    masked = keyed.join(variable_keys, ["workflow_id", "key"], "left_semi").select(
        "workflow_id", "template_id", "pos"
    )
    whole = F.array_join("tokens", "")
    final = _replaced(step1, masked, lambda i: F.lit(MASK))
    listed = final.select("workflow_id", "template_id", whole.alias("_text"), F.regexp_replace(whole, MASK_ROW, MASK).alias("_short"))
    alike = Window.partitionBy("workflow_id", "_short")
    text = F.when(F.min("_text").over(alike) != F.max("_text").over(alike), F.col("_short")).otherwise(F.col("_text"))
    return listed.select("workflow_id", "template_id", text.alias("_text")).select(
        "workflow_id",
        "template_id",
        F.col("_text").alias("refined_template"),
        template_id("_text").alias("refined_template_id"),
        error_flag("_text").alias("refined_is_error"),
    )


def workflows_of(runs: DataFrame) -> DataFrame:
    """run_id to workflow_id, for runs that have one."""
    return runs.select("run_id", "workflow_id").where(F.col("workflow_id").isNotNull())


def with_refined(lines: DataFrame, runs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """First-pass lines with what the ``dictionary`` has for their workflow and template; null for lines of runs without a workflow.

    It reaches the lines as one row per (run, template), so they take part in a single join.
    """
    mapping = (
        lines.select("run_id", "template_id").distinct()
        .join(workflows_of(runs), "run_id", "inner")
        .join(dictionary, ["workflow_id", "template_id"], "inner")
    )
    return lines.join(mapping, ["run_id", "template_id"], "left")


def refined_ids(lines: DataFrame, runs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """First-pass lines with refined template ids and error flags. No text takes part."""
    out = with_refined(lines, runs, dictionary.drop("refined_template"))
    refined = {name: F.coalesce(f"refined_{name}", name) for name in ("template_id", "is_error")}
    return out.withColumns(refined).select(*lines.columns)


def refine_templates(templated: DataFrame, runs: DataFrame, min_variants: int = 4, history: DataFrame | None = None) -> DataFrame:
    """Re-template every line with its workflow's refined dictionary.

    ``templated`` is the first-pass output (run_id, line_no, line, template,
    template_id, is_error, and any other columns, which are kept); ``runs``
    maps run_id to workflow_id.  Lines of runs without a run record keep their
    first-pass template.  Each first-pass template maps to one refined template
    per workflow, so refinement only merges templates, never splits them.
    The dictionary is learned from ``history``, first-pass lines that include
    those of ``templated``; without it, from ``templated``.
    """
    # Lines are read several times; written first, they are cleaned and masked once.
    templated = sinks.write_table(templated, run_dir(templated.sparkSession, "first_pass_lines"))
    if history is not None:
        history = sinks.write_table(history, run_dir(history.sparkSession, "first_pass_lines"))
    dictionary = refined_dictionary(templated if history is None else history, workflows_of(runs), min_variants)
    out = with_refined(templated, runs, dictionary)
    kept = [c for c in templated.columns if c not in ("template", "template_id", "is_error")]
    return out.select(
        *kept,
        "workflow_id",
        F.col("template_id").alias("base_template_id"),
        F.coalesce("refined_template", "template").alias("template"),
        F.coalesce("refined_template_id", "template_id").alias("template_id"),
        F.coalesce("refined_is_error", "is_error").alias("is_error"),
    )
