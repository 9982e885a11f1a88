"""What the templates leave out: the values in a log's lines, and the time that passes between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import mask_template, template_id
from ..functions.text import VARIABLE_TOKEN, digest
from .blocks import with_next


def _pieces() -> Column:
    """The pieces of a line that its template masks, from the left."""
    return F.regexp_extract_all("line", F.lit(VARIABLE_TOKEN), F.lit(0))


def held_values(lines: DataFrame) -> DataFrame:
    """The value that a run has at each masked place of a template, null unless all lines with that template agree.

    One row per ``run_id``, ``template_id`` and ``position`` (from 1; 0 stands for the template as a whole). ``value`` is a digest of the text, which
    ``with_values`` finds again. Only the least and the greatest digest are kept, so each task hands on one row per place without sorting its
    lines, and replayed lines need not be dropped first.
    """
    # The blank at position 0 counts the lines. One with fewer values, which holds a mask as plain text, leaves a gap in a later count.
    pieces = F.concat(F.array(F.lit("")), _pieces())
    placed = lines.select("run_id", template_id(mask_template("line")).alias("template_id"), F.posexplode(pieces).alias("position", "text"))
    a, b = digest("text")
    key = ["run_id", "template_id"]
    ends = [end(half).alias(f"{name}_{h}") for h, half in (("a", a), ("b", b)) for name, end in (("min", F.min), ("max", F.max))]
    found = placed.groupBy(*key, "position").agg(F.count(F.lit(1)).alias("n"), *ends)
    n_lines = F.max("n").over(Window.partitionBy(*key))
    agreed = F.when((F.col("min_a") == F.col("max_a")) & (F.col("min_b") == F.col("max_b")) & (F.col("n") == n_lines), F.struct("min_a", "min_b"))
    return found.select(*key, "position", agreed.alias("value"))


def with_values(changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the texts ``previous_value`` and ``value`` to ``changed_values``; only lines of the runs in ``changes`` are looked through."""
    now = changes.select("run_id", "template_id", "position")
    wanted = now.union(changes.select("previous_run_id", "template_id", "position")).distinct()
    logs = lines.join(wanted.select("run_id").distinct(), "run_id", "left_semi")
    logs = logs.select("run_id", template_id(mask_template("line")).alias("template_id"), _pieces().alias("pieces"))
    place = ["run_id", "template_id", "position"]
    text = F.get("pieces", F.col("position") - 1)
    # All lines of the run have the same text there.
    texts = logs.join(wanted, ["run_id", "template_id"]).groupBy(*place).agg(F.min(text).alias("value"))
    before = texts.select(F.col("run_id").alias("previous_run_id"), "template_id", "position", F.col("value").alias("previous_value"))
    both = changes.join(texts, place).join(before, ["previous_run_id", "template_id", "position"])
    return both.select(*place, "previous_value", "value", "held_runs")


def changed_values(runs: DataFrame, values: DataFrame, min_held: int = 2) -> DataFrame:
    """Values that changed after at least ``min_held`` runs in a row had the same one.

    The runs whose log has the template are put in order for each workflow and base branch. A run without one value for the place ends a row of
    equal ones. ``previous_run_id`` is the last run with the value before, and ``held_runs`` counts the runs that had it.
    """
    if min_held < 1:
        raise ValueError("a value is held by at least one run")
    branch = ["workflow_id", "base_branch", "template_id"]
    known = runs.where("base_branch is not null").select("run_id", "workflow_id", "base_branch", "created_at")
    in_order = Window.partitionBy(*branch).orderBy("created_at", "run_id")
    placed = values.join(known, "run_id").withColumn("place", F.dense_rank().over(in_order)).where("position > 0")
    at_place = Window.partitionBy(*branch, "position").orderBy("place")
    follows = F.coalesce((F.lag("place").over(at_place) == F.col("place") - 1) & (F.lag("value").over(at_place) == F.col("value")), F.lit(False))
    so_far = at_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = placed.withColumn("first", F.when(~follows, F.col("place"))).withColumn("first", F.max("first").over(so_far))
    before = F.lag(F.struct("place", "value", "run_id", (F.col("place") - F.col("first") + 1).alias("held"))).over(at_place)
    return (
        held.withColumn("before", before)
        .where((F.col("before.place") == F.col("place") - 1) & (F.col("before.value") != F.col("value")) & (F.col("before.held") >= min_held))
        .select(
            "run_id",
            "template_id",
            F.col("position").cast("int").alias("position"),
            F.col("before.run_id").alias("previous_run_id"),
            F.col("before.held").cast("long").alias("held_runs"),
        )
    )


def time_spent(templated: DataFrame, block_size: int) -> DataFrame:
    """Microseconds from the lines of each template to the next line of the run, over lines with a time; below 0 where the clock steps back."""
    timed = templated.where("ts is not null").select("run_id", "line_no", "template_id", F.unix_micros("ts").alias("at"))
    spent = F.coalesce(F.col("next_at") - F.col("at"), F.lit(0))
    following = with_next(timed, key="run_id", order="line_no", value="at", out="next_at", block_size=block_size)
    return following.groupBy("run_id", "template_id").agg(F.sum(spent).alias("micros"))


def time_changes(pairs: DataFrame, spent: DataFrame) -> DataFrame:
    """Time spent after each template by a run and by its baseline; no rows for a pair of which one side has no line with a time."""
    timed = spent.select("run_id").distinct()
    both = pairs.join(timed, "run_id", "left_semi").join(timed.withColumnRenamed("run_id", "baseline_run_id"), "baseline_run_id", "left_semi")
    logs = spent.withColumnRenamed("run_id", "log")
    nothing = F.lit(0).cast("long")
    before = both.select("run_id", F.col("baseline_run_id").alias("log")).join(logs, "log")
    now = both.select("run_id", F.col("run_id").alias("log")).join(logs, "log")
    sides = before.select("run_id", "template_id", F.col("micros").alias("previous"), nothing.alias("current")).union(
        now.select("run_id", "template_id", nothing, "micros")
    )
    return (
        sides.groupBy("run_id", "template_id")
        .agg(F.sum("previous").alias("previous_micros"), F.sum("current").alias("current_micros"))
        .withColumn("delta_micros", F.col("current_micros") - F.col("previous_micros"))
    )
