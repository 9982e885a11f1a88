"""logdelta: structural comparison of CI logs on Apache Spark.

Logs become templates, templates become per-run profiles and transition
graphs, every run is paired with its last green run, and every pair yields
template deltas, divergences, ranked changes and a verdict.  Everything is a
DataFrame transformation, so the same operators run in batch over the whole
history or inside Structured Streaming micro-batches.
"""

from .config import Options

__all__ = ["Options"]
