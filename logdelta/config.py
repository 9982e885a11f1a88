"""Tunable rules of the comparison, kept together in one options object.

The defaults are the rules the library documents; every operator takes an
``Options`` so a team can tighten or loosen the noise floors without touching
code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Options:
    # Presence floor for a template that exists on one side only.
    presence_min_count: int = 3
    presence_min_share: float = 0.01
    # Shift floor for a template on both sides: the larger count, the absolute
    # change of share and the ratio of the larger share to the smaller one.
    shift_min_count: int = 3
    shift_min_share_change: float = 0.05
    shift_min_ratio: float = 2.0
    # Score of error-level changes: base + slope x share.
    error_base: float = 0.55
    error_slope: float = 0.09
    # Additive smoothing of template histograms for KL and JS.
    smoothing: float = 1.0
    # Entropy changes below this are treated as unchanged.
    entropy_tolerance: float = 1e-9
    # Changes shown inline per pair, and line references kept per side.
    top_k: int = 20
    line_ref_cap: int = 100
    # Reports are cut into pages of about this many bytes, and messages hold no more than the other.
    page_bytes: int = 32_768
    message_bytes: int = 65_536
    # Stored logs live this long.
    retention_days: int = 90
    # Name of a stored log usable as a baseline (compared case-insensitively).
    baseline_artifact_name: str = "baseline-log"
    # Lines per block when a per-run order is needed; a block is the unit of
    # work, so one huge run is spread over many tasks.
    block_size: int = 131072
    # Templates in a sequence, for transitions, their entropy and new or vanished sequences.
    sequence_size: int = 2
    # Refinement: a word position becomes variable when at least this many
    # templates differ only there.
    min_variants: int = 4
    # Compare runs on templates refined per workflow (see operators.refine)
    # instead of first-pass templates; both sides of a pair then share their
    # workflow's dictionary.
    refine_templates: bool = False
    # Accuracy of percentile_approx (1/accuracy is the rank error).
    quantile_accuracy: int = 100000
    # Relative standard deviation of approx_count_distinct.
    distinct_rsd: float = 0.01


DEFAULT = Options()
