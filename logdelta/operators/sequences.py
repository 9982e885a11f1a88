"""Template sequences within a run: bigrams, transition probabilities, branching entropy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import digest, pack_id, unpack_id
from ..session import run_dir
from ..sources import sinks
from .blocks import next_across_blocks, with_last, with_next


def template_ngrams(templated: DataFrame, block_size: int, size: int = 2) -> DataFrame:
    """Every sequence of ``size`` consecutive templates of a run: (run_id, line_no, src, dst).

    ``line_no`` is that of its first line and ``dst`` its last template. ``src`` is what comes before: one template id, or for longer sequences
    their ids joined by blanks. So all later steps, such as transition probabilities, work for any size.
    """
    lines = templated.select("run_id", "line_no", "template_id")
    if size < 2:
        raise ValueError("a sequence has at least two templates")
    if size == 2:
        nxt = with_next(lines, key="run_id", order="line_no", value="template_id", out="dst", block_size=block_size)
        return nxt.filter(F.col("dst").isNotNull()).select("run_id", "line_no", F.col("template_id").alias("src"), "dst")
    item = lines.withColumn("item", F.struct("line_no", "template_id"))
    found = with_last(item, "run_id", "line_no", "item", size, "items", block_size).where(F.size("items") == size)
    before = F.array_join(F.slice("items.template_id", 1, size - 1), " ")
    return found.select("run_id", F.col("items")[0]["line_no"].alias("line_no"), before.alias("src"), F.col("template_id").alias("dst"))


def transition_probabilities(ngrams: DataFrame) -> DataFrame:
    """Per (run_id, src, dst): n bigrams, n_out = bigrams leaving src, probability = n / n_out."""
    return with_probability(ngrams.groupBy("run_id", "src", "dst").agg(F.count(F.lit(1)).alias("n")))


def transitions_of_lines(templated: DataFrame) -> DataFrame:
    """``transition_probabilities`` of lines that know the template after them in their block (``next_id``).

    Lines are counted where they are read; only the counts are shuffled.
    """
    inside = templated.where("next_id is not null").select("run_id", "template_id", "next_id")
    steps = inside.unionByName(next_across_blocks(templated, "run_id", "line_no", "template_id", "next_id"))
    counted = transition_probabilities(steps.select("run_id", pack_id("template_id").alias("src"), pack_id("next_id").alias("dst")))
    return counted.withColumns({name: unpack_id(name) for name in ("src", "dst")})


def with_probability(counts: DataFrame) -> DataFrame:
    """Add ``n_out`` and ``probability`` to bigram counts (run_id, src, dst, n).

    Rows come out by source first. Runs share their templates, so equal ids lie side by side and compress well in later shuffles.
    """
    n_out = F.sum("n").over(Window.partitionBy("src", "run_id"))
    return counts.withColumn("n_out", n_out).withColumn("probability", F.col("n") / F.col("n_out"))


def successions(templated: DataFrame, key: str, block_size: int, replayed: bool = False) -> DataFrame:
    """What a comparison needs to know of a log: how often each template was followed by each other one.

    One row per ``key``, ``template_id``, ``is_error`` and ``next_id`` (null for the last line), with ``n``. Small beside the log, it gives both its
    profile and its transitions. ``replayed`` says that lines may have been delivered more than once; each counts once.
    """
    lines = templated.select(key, "line_no", pack_id("template_id").alias("template_id"), "is_error")
    following = with_next(lines, key=key, order="line_no", value="template_id", out="next_id", block_size=block_size, replayed=replayed)
    counted = following.groupBy(key, "template_id", "is_error", "next_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumns({name: unpack_id(name) for name in ("template_id", "next_id")})


def of_successions(rows: DataFrame) -> DataFrame:
    """Transition probabilities of logs known by their ``successions``."""
    pairs = rows.where("next_id is not null").select("run_id", pack_id("template_id").alias("src"), pack_id("next_id").alias("dst"), "n")
    return with_probability(pairs).withColumns({name: unpack_id(name) for name in ("src", "dst")})


def branching_entropy(transitions: DataFrame) -> DataFrame:
    """Shannon entropy in bits of each source template's successors."""
    return transitions.groupBy("run_id", "src").agg(
        F.first("n_out").alias("n_out"),
        (F.lit(0.0) - F.sum(F.col("probability") * F.log2("probability"))).alias("entropy_bits"),
    )


def first_departures(pairs: DataFrame, templated: DataFrame, lengths: tuple[int, ...], block_size: int) -> DataFrame:
    """The first line at which a run's log leaves the course of its baseline.

    ``pairs`` has ``run_id`` and ``baseline_run_id``. A log is its templates, as many start marks before them as needed and an end mark after them. A run departs
    at the first place where the last ``length`` items occur nowhere in the baseline's log in this order; the larger the length, the
    earlier. One row per pair and length: ``run_id``, ``length``, ``departed``, ``n_followed`` (lines before that place), and ``line_no`` and
    ``template_id`` of the line there, null at the end mark. A run that never departs has followed with all its lines.
    """
    runs = pairs.select("run_id").union(pairs.select(F.col("baseline_run_id").alias("run_id"))).distinct()
    lines = templated.select("run_id", "line_no", "template_id").join(runs, "run_id", "left_semi")
    sizes = lines.groupBy("run_id").agg(F.max("line_no").alias("last"))
    # A line number after the last one stands for the end mark.
    ends = runs.join(sizes, "run_id", "left").select("run_id", (F.coalesce("last", F.lit(-1)) + 1).alias("line_no"), F.lit("end").alias("template_id"))
    longest = max(lengths)
    items = with_last(lines.union(ends), "run_id", "line_no", "template_id", longest, "items", block_size)
    padded = F.concat(F.array_repeat(F.lit("start"), longest - F.size("items")), F.col("items"))
    # Equal sequences are counted once per run. They are compared by a digest of their ids, so only numbers are shuffled.
    ways = F.array(
        *[F.struct(F.lit(n).alias("length"), *[half.alias(h) for h, half in zip("ab", digest(F.slice(padded, longest - n + 1, n)))]) for n in lengths]
    )
    each = items.select("run_id", "_position", "line_no", F.explode(ways).alias("w"))
    # Positions rise with line numbers.
    seen = each.groupBy("run_id", "w.length", "w.a", "w.b").agg(F.min("_position").alias("at"), F.min("line_no").alias("line_no"))
    # Read for both sides of the pairs.
    seen = sinks.write_table(seen, run_dir(templated.sparkSession, "seen_sequences"))
    own = pairs.select("run_id", "baseline_run_id").join(seen, "run_id")
    known = seen.select(F.col("run_id").alias("baseline_run_id"), "length", "a", "b")
    first = own.join(known, ["baseline_run_id", "length", "a", "b"], "left_anti").groupBy("run_id", "length")
    first = first.agg(F.min("at").alias("at"), F.min("line_no").alias("line_no"))
    # The end mark is no line, so it finds none.
    first = first.join(templated.select("run_id", "line_no", "template_id"), ["run_id", "line_no"], "left")
    n_lines = items.groupBy("run_id").agg((F.count(F.lit(1)) - 1).alias("n_lines"))
    wanted = pairs.select("run_id", F.explode(F.array(*map(F.lit, lengths))).alias("length"))
    at_line = F.col("template_id").isNotNull()
    return wanted.join(first, ["run_id", "length"], "left").join(n_lines, "run_id").select(
        "run_id",
        "length",
        F.col("at").isNotNull().alias("departed"),
        F.coalesce("at", "n_lines").alias("n_followed"),
        F.when(at_line, F.col("line_no")).alias("line_no"),
        "template_id",
    )
