r"""Reference SQL for the jobs, written for DuckDB over views named after the input tables.

Each constant states what one job returns in plain SQL, independent of how the
Spark job computes it; the test suite compares the two.  The statements share
common table expressions, built up in the order of the comparison: lines,
templates, profiles, runs, baselines, deltas, changes, sequences, verdicts.
"""

from __future__ import annotations

_LINES = r"""
lines AS (
  SELECT run_id, line_no, any_value(ts) AS ts,
         any_value(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END) AS line,
         min(ingested_at) AS ingested_at
  FROM log_lines GROUP BY run_id, line_no
)"""

_TEMPLATED = _LINES + r""",
masked AS (
  SELECT *, regexp_replace(line, '[^\s]*[0-9][^\s]*', '<*>', 'g') AS template FROM lines
),
templated AS (
  SELECT *, 'h:' || substr(sha256(template), 1, 32) AS template_id,
         regexp_matches(template, '(^|[^\pL\pN_])(ERROR|FATAL|CRITICAL|PANIC)([^\pL\pN_]|$)') AS is_error
  FROM masked
)"""

_PROFILES = _TEMPLATED + r""",
profiles AS (
  SELECT run_id, template_id, count(*)::BIGINT AS n,
         count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS frequency,
         any_value(template) AS template, bool_or(is_error) AS is_error
  FROM templated GROUP BY run_id, template_id
),
stats AS (
  SELECT run_id, count(*)::BIGINT AS lines_observed, count(DISTINCT template_id)::BIGINT AS unique_templates,
         min(ts) AS window_start, max(ts) AS window_end
  FROM templated GROUP BY run_id
)"""

_RUNS = r"""
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY run_attempt DESC, updated_at DESC) AS rn
    FROM workflow_runs) WHERE rn = 1
),
parsed AS (
  SELECT *,
         CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' ELSE false END AS ok,
         lower(trim(event)) = 'pull_request' AS is_pr,
         CASE WHEN json_valid(payload)
              THEN regexp_replace(json_extract_string(payload, '$.ref'), '^refs/heads/', '') END AS plain_ref
  FROM latest
),
runs AS (
  SELECT run_id, run_attempt, repo, workflow_id, workflow_name, workflow_path, lower(trim(event)) AS event,
         CASE WHEN ok THEN CASE WHEN is_pr THEN json_extract_string(payload, '$.pull_request.head.sha')
                                ELSE json_extract_string(payload, '$.after') END END AS head_sha,
         CASE WHEN ok THEN CASE WHEN is_pr THEN json_extract_string(payload, '$.pull_request.head.ref')
                                ELSE plain_ref END END AS branch,
         CASE WHEN ok THEN CASE WHEN is_pr THEN json_extract_string(payload, '$.pull_request.base.ref')
                                ELSE plain_ref END END AS base_branch,
         CASE WHEN ok AND is_pr THEN TRY_CAST(json_extract_string(payload, '$.number') AS BIGINT) END AS pr_number,
         lower(trim(conclusion)) AS conclusion,
         CASE WHEN lower(trim(build_status)) IN ('success', 'green') THEN 'green'
              WHEN lower(trim(build_status)) IN ('failure', 'red') THEN 'red'
              ELSE 'unknown' END AS build_status,
         created_at, run_url
  FROM parsed
)"""

_LAST_GREEN = _RUNS + r""",
last_green AS (
  SELECT run_id, candidate_run_id FROM (
    SELECT p.run_id, c.run_id AS candidate_run_id,
           row_number() OVER (PARTITION BY p.run_id ORDER BY c.created_at DESC, c.run_id DESC) AS rn
    FROM runs p LEFT JOIN runs c
      ON c.workflow_id = p.workflow_id AND c.branch = p.base_branch AND c.conclusion = 'success'
     AND (c.created_at < p.created_at OR (c.created_at = p.created_at AND c.run_id < p.run_id))
  ) WHERE rn = 1
)"""

_RESOLVED = _PROFILES + "," + _LAST_GREEN + r""",
live AS (
  SELECT * FROM (
    SELECT lg.run_id, a.artifact_id,
           row_number() OVER (PARTITION BY lg.run_id ORDER BY a.created_at DESC, a.artifact_id DESC) AS rn
    FROM last_green lg JOIN runs p ON p.run_id = lg.run_id
    JOIN artifacts a ON a.run_id = lg.candidate_run_id AND lower(a.name) = 'baseline-log'
     AND a.created_at <= p.created_at AND p.created_at < a.expires_at
  ) WHERE rn = 1
),
reasons AS (
  SELECT lg.run_id, lg.candidate_run_id, l.artifact_id,
         CASE WHEN lg.candidate_run_id IS NULL THEN 'no_green_run'
              WHEN l.artifact_id IS NULL THEN 'no_stored_log'
              WHEN s.run_id IS NULL THEN 'empty_log' END AS cold_start_reason
  FROM last_green lg LEFT JOIN live l ON l.run_id = lg.run_id LEFT JOIN stats s ON s.run_id = lg.candidate_run_id
),
resolved AS (
  SELECT run_id,
         CASE WHEN cold_start_reason IS NULL THEN candidate_run_id END AS baseline_run_id,
         CASE WHEN cold_start_reason IS NULL THEN artifact_id END AS baseline_artifact_id,
         cold_start_reason
  FROM reasons
),
pairs AS (
  SELECT r.run_id, r.baseline_run_id,
         coalesce(sp.lines_observed, 0) AS previous_lines, coalesce(sc.lines_observed, 0) AS current_lines
  FROM resolved r LEFT JOIN stats sp ON sp.run_id = r.baseline_run_id LEFT JOIN stats sc ON sc.run_id = r.run_id
  WHERE r.baseline_run_id IS NOT NULL
)"""

_DELTAS = _RESOLVED + r""",
cur_side AS (SELECT p.run_id, f.template_id, f.n, f.template, f.is_error FROM pairs p JOIN profiles f ON f.run_id = p.run_id),
prev_side AS (SELECT p.run_id, f.template_id, f.n, f.template, f.is_error FROM pairs p JOIN profiles f ON f.run_id = p.baseline_run_id),
outer_sides AS (
  SELECT coalesce(c.run_id, b.run_id) AS run_id, coalesce(c.template_id, b.template_id) AS template_id,
         b.n AS bn, c.n AS cn, coalesce(c.template, b.template) AS template, coalesce(c.is_error, b.is_error) AS is_error
  FROM cur_side c FULL OUTER JOIN prev_side b ON c.run_id = b.run_id AND c.template_id = b.template_id
),
deltas AS (
  SELECT o.run_id, o.template_id, coalesce(bn, 0)::BIGINT AS previous_count, coalesce(cn, 0)::BIGINT AS current_count,
         (coalesce(cn, 0) - coalesce(bn, 0))::BIGINT AS delta,
         CASE WHEN bn > 0 THEN bn / p.previous_lines END AS previous_frequency,
         CASE WHEN cn > 0 THEN cn / p.current_lines END AS current_frequency,
         p.previous_lines, p.current_lines, p.baseline_run_id, o.template, o.is_error
  FROM outer_sides o JOIN pairs p ON p.run_id = o.run_id
),
smoothed AS (
  SELECT run_id,
         (previous_count + 1.0) / (previous_lines + count(*) OVER (PARTITION BY run_id)) AS p,
         (current_count + 1.0) / (current_lines + count(*) OVER (PARTITION BY run_id)) AS q
  FROM deltas
),
divergence AS (
  SELECT pr.run_id,
         coalesce(sum(s.q * log2(s.q / s.p)), 0.0) AS kl_divergence,
         coalesce(0.5 * sum(s.p * log2(s.p / ((s.p + s.q) / 2))) + 0.5 * sum(s.q * log2(s.q / ((s.p + s.q) / 2))), 0.0) AS js_divergence
  FROM pairs pr LEFT JOIN smoothed s ON s.run_id = pr.run_id GROUP BY pr.run_id
)"""

_CLASSIFIED = _DELTAS + r""",
shares AS (
  SELECT *, coalesce(previous_count / nullif(previous_lines, 0), 0.0) AS previous_share,
            coalesce(current_count / nullif(current_lines, 0), 0.0) AS current_share
  FROM deltas WHERE delta <> 0
),
flags AS (
  SELECT *, previous_count > 0 AND current_count > 0 AS both_sides,
         greatest(previous_count, current_count) >= 3 AND abs(current_share - previous_share) >= 0.05
           AND greatest(previous_share, current_share) >= least(previous_share, current_share) * 2.0 AS shift
  FROM shares
),
matched AS (
  SELECT *, CASE
      WHEN is_error AND previous_count = 0 THEN 'new_error_pattern'
      WHEN is_error AND both_sides AND current_share > previous_share AND shift THEN 'escalated_pattern'
      WHEN is_error AND current_count = 0 THEN 'resolved_pattern'
      WHEN previous_count = 0 AND current_count >= 3 AND current_share >= 0.01 THEN 'new_template'
      WHEN current_count = 0 AND previous_count >= 3 AND previous_share >= 0.01 THEN 'vanished_template'
      WHEN both_sides AND shift THEN 'frequency_shift' END AS matched_kind
  FROM flags
),
classified AS (
  SELECT *,
         coalesce(matched_kind, CASE WHEN previous_count = 0 THEN 'new_template'
                                     WHEN current_count = 0 THEN 'vanished_template'
                                     ELSE 'frequency_shift' END) AS kind,
         CASE matched_kind WHEN 'new_error_pattern' THEN 0 WHEN 'escalated_pattern' THEN 0
              WHEN 'resolved_pattern' THEN 1 WHEN 'new_template' THEN 2 WHEN 'vanished_template' THEN 2
              WHEN 'frequency_shift' THEN 3 END AS tier,
         matched_kind IS NOT NULL AS significant,
         CASE WHEN matched_kind IN ('new_error_pattern', 'escalated_pattern', 'resolved_pattern') THEN 'high'
              WHEN matched_kind IS NOT NULL THEN 'medium' ELSE 'low' END AS severity,
         CASE WHEN matched_kind IN ('new_error_pattern', 'escalated_pattern') THEN 'regression'
              WHEN matched_kind = 'resolved_pattern' THEN 'recovery' END AS polarity,
         CASE WHEN matched_kind IN ('new_error_pattern', 'escalated_pattern') THEN 0.55 + 0.09 * current_share
              WHEN matched_kind = 'resolved_pattern' THEN 0.55 + 0.09 * previous_share
              WHEN previous_count = 0 THEN current_share
              WHEN current_count = 0 THEN previous_share
              ELSE abs(current_share - previous_share) END AS significance
  FROM matched
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY tier, significance DESC, template_id) AS rank
  FROM classified WHERE significant
)"""

_SEQUENCES = _CLASSIFIED + r""",
ngrams AS (
  SELECT * FROM (
    SELECT run_id, line_no, template_id AS src, lead(template_id) OVER (PARTITION BY run_id ORDER BY line_no) AS dst
    FROM templated) WHERE dst IS NOT NULL
),
transitions AS (
  SELECT run_id, src, dst, count(*)::BIGINT AS n,
         (sum(count(*)) OVER (PARTITION BY run_id, src))::BIGINT AS n_out,
         count(*) / sum(count(*)) OVER (PARTITION BY run_id, src) AS probability
  FROM ngrams GROUP BY run_id, src, dst
),
entropies AS (
  SELECT run_id, src, sum(n)::BIGINT AS n_out, 0.0 - sum(probability * log2(probability)) AS entropy_bits
  FROM transitions GROUP BY run_id, src
),
cur_ent AS (SELECT p.run_id, e.src, e.entropy_bits FROM pairs p JOIN entropies e ON e.run_id = p.run_id),
prev_ent AS (SELECT p.run_id, e.src, e.entropy_bits FROM pairs p JOIN entropies e ON e.run_id = p.baseline_run_id),
branching AS (
  SELECT coalesce(c.run_id, b.run_id) AS run_id, coalesce(c.src, b.src) AS template_id,
         coalesce(b.entropy_bits, 0.0) AS previous_entropy_bits, coalesce(c.entropy_bits, 0.0) AS current_entropy_bits,
         coalesce(c.entropy_bits, 0.0) - coalesce(b.entropy_bits, 0.0) AS delta_bits
  FROM cur_ent c FULL OUTER JOIN prev_ent b ON c.run_id = b.run_id AND c.src = b.src
),
cur_tr AS (SELECT p.run_id, t.src, t.dst, t.n, t.n_out, t.probability FROM pairs p JOIN transitions t ON t.run_id = p.run_id),
prev_tr AS (SELECT p.run_id, t.src, t.dst, t.n, t.n_out, t.probability FROM pairs p JOIN transitions t ON t.run_id = p.baseline_run_id),
rate_changes AS (
  SELECT c.run_id, c.src, c.dst, b.probability AS previous_probability, c.probability AS current_probability,
         c.probability - b.probability AS delta
  FROM cur_tr c JOIN prev_tr b ON c.run_id = b.run_id AND c.src = b.src AND c.dst = b.dst
  WHERE b.n * c.n_out <> c.n * b.n_out
),
summaries AS (
  SELECT p.run_id,
         (coalesce(t.n, 0) + coalesce(b.n, 0) + coalesce(r.n, 0))::BIGINT AS total_changes,
         coalesce(s.n, 0)::BIGINT AS significant_changes,
         (coalesce(t.n, 0) + coalesce(b.n, 0) + coalesce(r.n, 0) - coalesce(s.n, 0))::BIGINT AS suppressed_changes,
         coalesce(s.reg, false) AS has_regression
  FROM pairs p
  LEFT JOIN (SELECT run_id, count(*) AS n FROM deltas WHERE delta <> 0 GROUP BY run_id) t ON t.run_id = p.run_id
  LEFT JOIN (SELECT run_id, count(*) AS n FROM branching WHERE abs(delta_bits) > 1e-9 GROUP BY run_id) b ON b.run_id = p.run_id
  LEFT JOIN (SELECT run_id, count(*) AS n FROM rate_changes GROUP BY run_id) r ON r.run_id = p.run_id
  LEFT JOIN (SELECT run_id, count(*) FILTER (WHERE significant) AS n,
                    bool_or(significant AND polarity IS NOT DISTINCT FROM 'regression') AS reg
             FROM classified GROUP BY run_id) s ON s.run_id = p.run_id
),
verdicts AS (
  SELECT r.run_id,
         CASE WHEN res.baseline_run_id IS NULL THEN 'cold-start'
              WHEN coalesce(s.significant_changes, 0) = 0 THEN 'clean'
              WHEN s.has_regression THEN 'regression' ELSE 'drift' END AS state,
         CASE WHEN res.baseline_run_id IS NULL THEN 0 ELSE coalesce(s.total_changes, 0) END::BIGINT AS total_changes,
         CASE WHEN res.baseline_run_id IS NULL THEN 0 ELSE coalesce(s.significant_changes, 0) END::BIGINT AS significant_changes
  FROM runs r LEFT JOIN resolved res ON res.run_id = r.run_id LEFT JOIN summaries s ON s.run_id = r.run_id
)"""


def _with(ctes: str, body: str) -> str:
    return "WITH RECURSIVE " + ctes.strip() + "\n" + body.strip() + "\n"


INGEST_LOG_LINES_SQL = _with(_LINES, "SELECT run_id, line_no, ts, line FROM lines")
EXTRACT_TEMPLATES_SQL = _with(_TEMPLATED, "SELECT run_id, line_no, template, template_id, is_error FROM templated")
TEMPLATE_PROFILES_SQL = _with(_PROFILES, "SELECT run_id, template_id, n, frequency FROM profiles")
TEMPLATE_CATALOG_SQL = _with(
    _PROFILES,
    "SELECT template_id, any_value(template) AS template, bool_or(is_error) AS is_error, "
    "sum(n)::BIGINT AS n_lines, count(*)::BIGINT AS n_runs FROM profiles GROUP BY template_id",
)
NORMALIZE_RUNS_SQL = _with(_RUNS, "SELECT * FROM runs")
LAST_GREEN_RUNS_SQL = _with(_LAST_GREEN, "SELECT run_id, candidate_run_id FROM last_green")
RESOLVE_BASELINES_SQL = _with(_RESOLVED, "SELECT * FROM resolved")
INPUT_PROVENANCE_SQL = _with(
    _PROFILES + "," + _RUNS,
    "SELECT r.run_id, CAST(r.run_id AS VARCHAR) AS label, coalesce(s.lines_observed, 0)::BIGINT AS lines_observed, "
    "coalesce(s.unique_templates, 0)::BIGINT AS unique_templates, s.window_start, s.window_end "
    "FROM runs r LEFT JOIN stats s ON s.run_id = r.run_id",
)
TEMPLATE_DELTAS_SQL = _with(
    _DELTAS,
    "SELECT run_id, template_id, previous_count, current_count, delta, previous_frequency, current_frequency FROM deltas",
)
KL_DIVERGENCE_SQL = _with(_DELTAS, "SELECT run_id, kl_divergence FROM divergence")
JS_STABILITY_SQL = _with(_DELTAS, "SELECT run_id, js_divergence, 1.0 - js_divergence AS stability_score FROM divergence")
NEW_TEMPLATES_SQL = _with(_DELTAS, "SELECT run_id, template_id, template, current_count FROM deltas WHERE previous_count = 0")
VANISHED_TEMPLATES_SQL = _with(_DELTAS, "SELECT run_id, template_id, template, previous_count FROM deltas WHERE current_count = 0")
CLASSIFY_CHANGES_SQL = _with(
    _CLASSIFIED,
    "SELECT run_id, template_id, previous_count, current_count, kind, tier, significant, severity, polarity, significance FROM classified",
)
NEW_ERROR_PATTERNS_SQL = _with(
    _CLASSIFIED,
    "SELECT run_id, template_id, current_count, severity, polarity, significance FROM classified "
    "WHERE significant AND kind = 'new_error_pattern'",
)
ESCALATED_PATTERNS_SQL = _with(
    _CLASSIFIED,
    "SELECT run_id, template_id, previous_count, current_count, severity, polarity, significance FROM classified "
    "WHERE significant AND kind = 'escalated_pattern'",
)
RESOLVED_PATTERNS_SQL = _with(
    _CLASSIFIED,
    "SELECT run_id, template_id, previous_count, severity, polarity, significance FROM classified "
    "WHERE significant AND kind = 'resolved_pattern'",
)
FREQUENCY_SHIFTS_SQL = _with(
    _CLASSIFIED,
    "SELECT run_id, template_id, previous_count, current_count, previous_share, current_share, severity, significance "
    "FROM classified WHERE significant AND kind = 'frequency_shift'",
)
RANK_CHANGES_SQL = _with(_CLASSIFIED, "SELECT run_id, rank::INTEGER AS rank, template_id, kind, tier, significance FROM ranked")
TOP_CHANGES_SQL = _with(
    _CLASSIFIED,
    "SELECT run_id, rank::INTEGER AS rank, template_id, kind, significance, "
    "greatest(count(*) OVER (PARTITION BY run_id) - 20, 0)::BIGINT AS remaining FROM ranked QUALIFY rank <= 20",
)
TEMPLATE_NGRAMS_SQL = _with(_SEQUENCES, "SELECT run_id, line_no, src, dst FROM ngrams")
TRANSITION_PROBABILITIES_SQL = _with(_SEQUENCES, "SELECT run_id, src, dst, n, probability FROM transitions")
BRANCHING_ENTROPY_SQL = _with(_SEQUENCES, "SELECT run_id, src, n_out, entropy_bits FROM entropies")
BRANCHING_DELTAS_SQL = _with(_SEQUENCES, "SELECT * FROM branching")
NGRAM_RATE_CHANGES_SQL = _with(_SEQUENCES, "SELECT * FROM rate_changes")
NEW_NGRAMS_SQL = _with(
    _SEQUENCES,
    "SELECT c.run_id, c.src, c.dst, c.n AS current_count FROM cur_tr c "
    "WHERE NOT EXISTS (SELECT 1 FROM prev_tr b WHERE b.run_id = c.run_id AND b.src = c.src AND b.dst = c.dst)",
)
VANISHED_NGRAMS_SQL = _with(
    _SEQUENCES,
    "SELECT b.run_id, b.src, b.dst, b.n AS previous_count FROM prev_tr b "
    "WHERE NOT EXISTS (SELECT 1 FROM cur_tr c WHERE b.run_id = c.run_id AND b.src = c.src AND b.dst = c.dst)",
)
CHANGE_SUMMARIES_SQL = _with(
    _SEQUENCES, "SELECT run_id, total_changes, significant_changes, suppressed_changes FROM summaries"
)
RUN_VERDICTS_SQL = _with(
    _SEQUENCES,
    "SELECT run_id, state, total_changes, significant_changes, state = 'regression' AS regression FROM verdicts",
)
GATE_RUNS_SQL = _with(_SEQUENCES, "SELECT run_id, state, 0 AS exit_code FROM verdicts")
ENFORCE_POLICIES_SQL = _with(
    _SEQUENCES,
    """
SELECT run_id, policy_id, state,
       CASE WHEN (fail_on = 'significant' AND state IN ('drift', 'regression')) OR (fail_on = 'regression' AND state = 'regression')
            THEN 2 ELSE 0 END AS exit_code,
       surface,
       (pr_number IS NOT NULL OR head_sha IS NOT NULL) AND CASE level
         WHEN 'never' THEN false WHEN 'regression' THEN state = 'regression'
         WHEN 'significant' THEN state IN ('drift', 'regression') ELSE true END AS should_post
FROM (
  SELECT v.run_id, p.policy_id, v.state, r.pr_number, r.head_sha, lower(trim(p.fail_on)) AS fail_on,
         CASE WHEN r.pr_number IS NULL THEN 'commit' ELSE 'pr' END AS surface,
         CASE WHEN r.pr_number IS NULL
              THEN CASE WHEN lower(trim(p.commit_level)) IN ('never', 'regression', 'significant', 'always')
                        THEN lower(trim(p.commit_level)) ELSE 'never' END
              ELSE CASE WHEN lower(trim(p.pr_level)) IN ('never', 'regression', 'significant', 'always')
                        THEN lower(trim(p.pr_level)) ELSE 'always' END END AS level
  FROM verdicts v
  JOIN runs r USING (run_id)
  LEFT JOIN workflow_policies p ON p.policy_id = (
    SELECT arg_max(q.policy_id, (q.effective_at, q.policy_id)) FROM workflow_policies q
    WHERE q.workflow_id = r.workflow_id AND q.effective_at <= r.created_at)
)""",
)
FAILURE_SIGNALS_SQL = _with(
    _RESOLVED,
    """
SELECT *, failed_with / (failed_with + passed_with) - failed_without / nullif(failed_without + passed_without, 0) AS signal
FROM (
  SELECT workflow_id, template_id, bool_or(is_error) AS is_error,
         count(DISTINCT run_id) FILTER (conclusion = 'failure') AS failed_with,
         count(DISTINCT run_id) FILTER (conclusion = 'success') AS passed_with,
         any_value(all_failed) - failed_with AS failed_without, any_value(all_passed) - passed_with AS passed_without
  FROM templated
  JOIN runs USING (run_id)
  JOIN (
    SELECT workflow_id, count(*) FILTER (conclusion = 'failure') AS all_failed, count(*) FILTER (conclusion = 'success') AS all_passed
    FROM runs WHERE run_id IN (SELECT run_id FROM log_lines) GROUP BY workflow_id
  ) USING (workflow_id)
  WHERE conclusion IN ('success', 'failure')
  GROUP BY workflow_id, template_id
)""",
)
ERROR_INCIDENTS_SQL = _with(
    _RESOLVED
    + """, placed AS (
  SELECT workflow_id, branch, run_id, head_sha, created_at,
         lag(run_id) OVER w AS run_before, lag(head_sha) OVER w AS sha_before, lead(run_id) OVER w AS run_after
  FROM runs
  WHERE event <> 'pull_request' AND branch IS NOT NULL AND run_id IN (SELECT run_id FROM log_lines)
  WINDOW w AS (PARTITION BY workflow_id, branch ORDER BY created_at, run_id)
), errors AS (SELECT DISTINCT run_id, template_id FROM templated WHERE is_error
), marked AS (
  SELECT p.*, e.template_id, (b.run_id IS NULL)::INT AS starts,
         sum((b.run_id IS NULL)::INT) OVER (PARTITION BY workflow_id, branch, e.template_id ORDER BY created_at, p.run_id) AS stretch
  FROM placed p JOIN errors e ON e.run_id = p.run_id
  LEFT JOIN errors b ON b.run_id = p.run_before AND b.template_id = e.template_id
)""",
    """
SELECT workflow_id, branch, template_id,
       max(run_id) FILTER (starts = 1) AS first_run_id, max(head_sha) FILTER (starts = 1) AS first_sha,
       max(run_before) FILTER (starts = 1) AS last_good_run_id, max(sha_before) FILTER (starts = 1) AS last_good_sha,
       arg_max(struct_pack(r := run_after), (created_at, run_id)).r AS fixed_run_id, count(*) AS n_runs
FROM marked GROUP BY workflow_id, branch, template_id, stretch""",
)
ERRORS_ELSEWHERE_SQL = _with(
    _CLASSIFIED
    + """, fresh AS (
  SELECT c.run_id, c.template_id, r.repo, r.created_at FROM classified c JOIN runs r ON r.run_id = c.run_id
  WHERE c.significant AND c.kind = 'new_error_pattern'
)""",
    """
SELECT a.run_id, a.template_id, count(b.run_id) AS other_runs, count(DISTINCT b.repo) AS other_repos
FROM fresh a LEFT JOIN fresh b ON b.template_id = a.template_id AND b.repo <> a.repo
 AND b.created_at BETWEEN a.created_at - INTERVAL 6 HOUR AND a.created_at + INTERVAL 6 HOUR
GROUP BY ALL""",
)
SIMILAR_FAILURES_SQL = _with(
    _PROFILES + "," + _RUNS
    + """, errors AS (
  SELECT p.run_id, p.template_id, r.created_at, count(*) OVER (PARTITION BY p.run_id) AS n
  FROM profiles p JOIN runs r ON r.run_id = p.run_id WHERE p.is_error
), alike AS (
  SELECT a.run_id, b.run_id AS similar_run_id, b.created_at, count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS similarity
  FROM errors a JOIN errors b ON a.template_id = b.template_id AND (b.created_at, b.run_id) < (a.created_at, a.run_id)
  GROUP BY a.run_id, b.run_id, b.created_at, a.n, b.n
), best AS (
  SELECT * FROM alike QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY similarity DESC, created_at DESC, similar_run_id DESC) = 1
)""",
    """
SELECT e.run_id, b.similar_run_id, coalesce(b.n_shared, 0) AS n_shared, coalesce(b.similarity, 0.0) AS similarity
FROM (SELECT DISTINCT run_id FROM errors) e LEFT JOIN best b ON b.run_id = e.run_id""",
)
CHANGE_PHASES_SQL = _with(
    _CLASSIFIED
    + """, steps AS (
  SELECT DISTINCT run_id, step_no, first_line_no, coalesce(lower(trim(phase)), '') AS phase FROM run_steps WHERE first_line_no IS NOT NULL
), phased AS (
  SELECT t.run_id, t.template_id, t.line_no, arg_max(s.phase, (s.first_line_no, s.step_no)) AS phase
  FROM templated t JOIN steps s ON s.run_id = t.run_id AND s.first_line_no <= t.line_no GROUP BY ALL
), counted AS (
  SELECT run_id, template_id, phase, count(*) AS n FROM phased WHERE phase <> '' GROUP BY ALL
), both_runs AS (
  SELECT k.run_id, k.rank, c.phase, sum(CASE WHEN c.run_id = k.baseline_run_id THEN n ELSE 0 END)::BIGINT AS previous_count,
         sum(CASE WHEN c.run_id = k.run_id THEN n ELSE 0 END)::BIGINT AS current_count
  FROM ranked k JOIN counted c ON c.template_id = k.template_id AND c.run_id IN (k.run_id, k.baseline_run_id) GROUP BY ALL
), best AS (
  SELECT * FROM both_runs WHERE previous_count <> current_count
  QUALIFY row_number() OVER (PARTITION BY run_id, rank ORDER BY abs(current_count - previous_count) DESC, phase) = 1
)""",
    """
SELECT k.run_id, k.rank::INTEGER AS rank, k.template_id, b.phase, coalesce(b.previous_count, 0) AS previous_count,
       coalesce(b.current_count, 0) AS current_count
FROM ranked k LEFT JOIN best b ON b.run_id = k.run_id AND b.rank = k.rank""",
)
REFRESH_VERDICTS_SQL = f"""
SELECT n.run_id, e.state AS previous_state, n.state, n.total_changes, n.significant_changes
FROM ({_with(_SEQUENCES, "SELECT * FROM verdicts")}) n
LEFT JOIN (
{_with(
    "known_lines AS (SELECT * FROM log_lines WHERE ingested_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00')," + _SEQUENCES.replace("FROM log_lines", "FROM known_lines"),
    "SELECT v.* FROM verdicts v JOIN runs r ON r.run_id = v.run_id WHERE r.created_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'",
)}) e ON e.run_id = n.run_id
WHERE e.run_id IS NULL OR (e.state, e.total_changes, e.significant_changes) <> (n.state, n.total_changes, n.significant_changes)
"""
WORKFLOW_HEALTH_DAILY_SQL = _with(
    _SEQUENCES,
    "SELECT r.workflow_id, CAST(r.created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS runs, "
    "count(*) FILTER (WHERE v.state = 'cold-start')::BIGINT AS cold_starts, "
    "count(*) FILTER (WHERE v.state = 'clean')::BIGINT AS clean, "
    "count(*) FILTER (WHERE v.state = 'drift')::BIGINT AS drift, "
    "count(*) FILTER (WHERE v.state = 'regression')::BIGINT AS regressions, "
    "sum(v.significant_changes)::BIGINT AS significant_changes "
    "FROM verdicts v JOIN runs r ON r.run_id = v.run_id GROUP BY ALL",
)
COLD_START_REASONS_SQL = _with(
    _RESOLVED,
    "SELECT r.workflow_id, x.cold_start_reason, count(*)::BIGINT AS n_runs, "
    "arg_min(r.run_id, (r.created_at, r.run_id)) AS first_run_id, arg_max(r.run_id, (r.created_at, r.run_id)) AS last_run_id "
    "FROM resolved x JOIN runs r ON r.run_id = x.run_id WHERE x.cold_start_reason IS NOT NULL GROUP BY ALL",
)
BASELINE_FANOUT_SQL = _with(
    _SEQUENCES,
    "SELECT x.baseline_run_id, count(*)::BIGINT AS n_runs, count(*) FILTER (WHERE v.state = 'regression')::BIGINT AS n_regressions, "
    "arg_max(x.run_id, (r.created_at, r.run_id)) AS last_run_id "
    "FROM resolved x JOIN runs r ON r.run_id = x.run_id JOIN verdicts v ON v.run_id = x.run_id "
    "WHERE x.baseline_run_id IS NOT NULL GROUP BY x.baseline_run_id",
)
ERROR_PATTERN_HISTORY_SQL = _with(
    _CLASSIFIED,
    "SELECT r.workflow_id, c.template_id, "
    "count(*) FILTER (WHERE c.kind = 'new_error_pattern')::BIGINT AS n_new, "
    "count(*) FILTER (WHERE c.kind = 'escalated_pattern')::BIGINT AS n_escalated, "
    "count(*) FILTER (WHERE c.kind = 'resolved_pattern')::BIGINT AS n_resolved, "
    "min(r.created_at) AS first_seen_at, max(r.created_at) AS last_seen_at, "
    "arg_min(r.run_id, (r.created_at, r.run_id)) AS first_run_id "
    "FROM classified c JOIN runs r ON r.run_id = c.run_id "
    "WHERE c.significant AND c.kind IN ('new_error_pattern', 'escalated_pattern', 'resolved_pattern') GROUP BY ALL",
)
FLAKY_ERROR_PATTERNS_SQL = _with(
    _CLASSIFIED,
    "SELECT r.workflow_id, r.base_branch, c.template_id, "
    "count(*) FILTER (WHERE c.kind = 'new_error_pattern')::BIGINT AS n_appeared, "
    "count(*) FILTER (WHERE c.kind = 'resolved_pattern')::BIGINT AS n_resolved, "
    "min(r.created_at) AS first_at, max(r.created_at) AS last_at, "
    "(count(*) FILTER (WHERE c.kind = 'new_error_pattern') >= 2 "
    " AND count(*) FILTER (WHERE c.kind = 'resolved_pattern') >= 2) AS flaky "
    "FROM classified c JOIN runs r ON r.run_id = c.run_id "
    "WHERE c.significant AND c.kind IN ('new_error_pattern', 'resolved_pattern') GROUP BY ALL",
)

ORPHAN_LOG_LINES_SQL = _with(
    _LINES,
    "SELECT run_id, count(*)::BIGINT AS n_lines, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at "
    "FROM lines WHERE run_id NOT IN (SELECT run_id FROM workflow_runs WHERE run_id IS NOT NULL) GROUP BY run_id",
)
EXPIRE_BASELINES_SQL = (
    "SELECT artifact_id, run_id, path, expires_at FROM artifacts "
    "WHERE expires_at <= TIMESTAMPTZ '2026-06-09 00:00:00+00'"
)
RESOLVE_PULL_REQUESTS_SQL = _with(
    _RUNS,
    "SELECT r.run_id, (SELECT p.number FROM pull_requests p WHERE p.repo = r.repo AND p.head_sha = r.head_sha "
    "ORDER BY p.state <> 'open', p.list_pos, p.number LIMIT 1) AS pr_number FROM runs r",
)
PUBLISH_BASELINES_SQL = _with(
    _PROFILES + "," + _RUNS,
    "SELECT r.run_id, r.workflow_id, s.lines_observed AS n_lines, r.created_at AS stored_at, "
    "r.created_at + INTERVAL 90 DAY AS expires_at FROM runs r JOIN stats s ON s.run_id = r.run_id "
    "WHERE NOT (r.event = 'push' AND r.build_status = 'red')",
)


def all_statements() -> dict[str, str]:
    """Job name -> reference SQL."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out

DAILY_TEMPLATE_DIFFS_SQL = _with(
    _TEMPLATED + r""",
day_counts AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, template_id, count(*)::BIGINT AS n
  FROM templated WHERE ts IS NOT NULL GROUP BY ALL
),
bounds AS (SELECT min(day) AS first_day, max(day) AS last_day FROM day_counts),
keyed AS (
  SELECT day AS d, template_id FROM day_counts
  UNION SELECT CAST(day + INTERVAL 1 DAY AS DATE) AS d, template_id FROM day_counts
)""",
    "SELECT CAST(k.d AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_start, k.template_id, "
    "coalesce(p.n, 0)::BIGINT AS previous_count, coalesce(c.n, 0)::BIGINT AS current_count, "
    "(coalesce(c.n, 0) - coalesce(p.n, 0))::BIGINT AS delta "
    "FROM keyed k CROSS JOIN bounds b "
    "LEFT JOIN day_counts c ON c.day = k.d AND c.template_id = k.template_id "
    "LEFT JOIN day_counts p ON p.day = CAST(k.d - INTERVAL 1 DAY AS DATE) AND p.template_id = k.template_id "
    "WHERE k.d > b.first_day AND k.d <= b.last_day",
)

TEMPLATE_CHURN_BY_WORKFLOW_SQL = _with(
    _PROFILES + "," + _RUNS + r""",
run_week AS (
  SELECT run_id, workflow_id, CAST(date_trunc('week', created_at) AS DATE) AS week_start FROM runs
),
seen AS (
  SELECT DISTINCT w.workflow_id, w.week_start, p.template_id FROM profiles p JOIN run_week w USING (run_id)
),
span AS (
  SELECT workflow_id, template_id, min(week_start) AS first_week, max(week_start) AS last_week FROM seen GROUP BY ALL
),
weekly AS (SELECT workflow_id, week_start, count(*) AS n_templates FROM seen GROUP BY ALL),
run_weeks AS (
  SELECT w.workflow_id, w.week_start, count(*) AS n_runs FROM stats s JOIN run_week w USING (run_id) GROUP BY ALL
),
firsts AS (SELECT workflow_id, first_week AS week_start, count(*) AS n FROM span GROUP BY ALL),
lasts AS (SELECT workflow_id, last_week AS week_start, count(*) AS n FROM span GROUP BY ALL)""",
    "SELECT k.workflow_id, k.week_start, coalesce(r.n_runs, 0)::BIGINT AS n_runs, k.n_templates::BIGINT AS n_templates, "
    "coalesce(f.n, 0)::BIGINT AS n_first_seen, coalesce(l.n, 0)::BIGINT AS n_last_seen "
    "FROM weekly k LEFT JOIN run_weeks r USING (workflow_id, week_start) "
    "LEFT JOIN firsts f USING (workflow_id, week_start) LEFT JOIN lasts l USING (workflow_id, week_start)",
)

BASELINE_LINEAGE_SQL = _with(
    _RESOLVED + r""",
chain AS (
  SELECT run_id, run_id AS at_run, 0 AS steps FROM resolved
  UNION ALL
  SELECT c.run_id, r.baseline_run_id, c.steps + 1
  FROM chain c JOIN resolved r ON r.run_id = c.at_run WHERE r.baseline_run_id IS NOT NULL
)""",
    "SELECT run_id, max(steps)::BIGINT AS depth, arg_max(at_run, steps) AS root_run_id FROM chain GROUP BY run_id",
)

FIRST_DEPARTURES_SQL = _with(
    _RESOLVED + r""",
marked AS (
  SELECT run_id, line_no, template_id FROM templated
  UNION ALL SELECT r.run_id, coalesce(max(t.line_no), -1) + 1, 'end' FROM runs r LEFT JOIN templated t ON t.run_id = r.run_id GROUP BY r.run_id
),
lengths AS (SELECT unnest([2, 3, 5]) AS length),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no) - 1 AS place,
         list(template_id) OVER (PARTITION BY run_id ORDER BY line_no ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS last5
  FROM marked
),
ways AS (
  SELECT run_id, place, line_no, template_id, length,
         CASE WHEN len(last5) < length THEN list_concat(['start'], last5) ELSE last5[len(last5) - length + 1:] END AS way
  FROM placed, lengths
),
known AS (SELECT DISTINCT run_id, length, way FROM ways),
departures AS (
  SELECT p.run_id, w.length, min(w.place) AS place FROM pairs p JOIN ways w ON w.run_id = p.run_id
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.run_id = p.baseline_run_id AND k.length = w.length AND k.way = w.way)
  GROUP BY p.run_id, w.length
)""",
    "SELECT p.run_id, l.length, d.place IS NOT NULL AS departed, coalesce(d.place, p.current_lines)::BIGINT AS n_followed, "
    "CASE WHEN w.template_id <> 'end' THEN w.line_no END AS line_no, nullif(w.template_id, 'end') AS template_id "
    "FROM pairs p CROSS JOIN lengths l LEFT JOIN departures d ON d.run_id = p.run_id AND d.length = l.length "
    "LEFT JOIN placed w ON w.run_id = d.run_id AND w.place = d.place",
)

UNUSUAL_CHANGES_SQL = _with(
    _CLASSIFIED + r""",
green AS (
  SELECT r.run_id, r.workflow_id FROM runs r JOIN stats s ON s.run_id = r.run_id
  WHERE r.conclusion = 'success' AND r.created_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
),
sizes AS (SELECT workflow_id, count(*) AS n FROM green GROUP BY workflow_id),
known_templates AS (SELECT DISTINCT g.workflow_id, p.template_id FROM green g JOIN profiles p ON p.run_id = g.run_id),
usual AS (
  SELECT k.workflow_id, k.template_id, list_sort(list(coalesce(p.frequency, 0.0))) AS shares
  FROM known_templates k JOIN green g ON g.workflow_id = k.workflow_id
  LEFT JOIN profiles p ON p.run_id = g.run_id AND p.template_id = k.template_id
  GROUP BY k.workflow_id, k.template_id
),
judged AS (
  SELECT c.run_id, c.template_id, c.kind, c.current_share AS share,
         CASE WHEN s.n >= 20 THEN coalesce(u.shares[((s.n + 19) // 20)::INT], 0.0) END AS low,
         CASE WHEN s.n >= 20 THEN coalesce(u.shares[((19 * s.n + 19) // 20)::INT], 0.0) END AS high
  FROM classified c JOIN runs r ON r.run_id = c.run_id LEFT JOIN sizes s ON s.workflow_id = r.workflow_id
  LEFT JOIN usual u ON u.workflow_id = r.workflow_id AND u.template_id = c.template_id
  WHERE c.significant AND r.created_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00'
)""",
    "SELECT *, coalesce(share < low OR share > high, true) AS unusual FROM judged",
)

PULL_REQUEST_VERDICTS_SQL = _with(
    _SEQUENCES + r""",
owned AS (
  SELECT r.run_id, r.repo, r.workflow_id, r.created_at,
         (SELECT p.number FROM pull_requests p WHERE p.repo = r.repo AND p.head_sha = r.head_sha
          ORDER BY p.state <> 'open', p.list_pos, p.number LIMIT 1) AS number
  FROM runs r
),
counted AS (
  SELECT o.repo, o.number, o.run_id, v.state, v.significant_changes,
         list_position(['regression', 'drift', 'clean', 'cold-start'], v.state) AS place
  FROM owned o JOIN verdicts v ON v.run_id = o.run_id
  WHERE NOT EXISTS (SELECT 1 FROM owned n WHERE n.repo = o.repo AND n.number = o.number AND n.workflow_id = o.workflow_id
                    AND (n.created_at > o.created_at OR (n.created_at = o.created_at AND n.run_id > o.run_id)))
),
deciding AS (
  SELECT *, row_number() OVER (PARTITION BY repo, number ORDER BY place, significant_changes DESC, run_id DESC) AS rn,
         count(*) OVER (PARTITION BY repo, number) AS n_workflows,
         sum(significant_changes) OVER (PARTITION BY repo, number) AS all_changes
  FROM counted
)""",
    "SELECT p.number, p.repo, coalesce(d.n_workflows, 0)::BIGINT AS n_workflows, d.state, d.run_id AS deciding_run_id, "
    "coalesce(d.all_changes, 0)::BIGINT AS significant_changes "
    "FROM pull_requests p LEFT JOIN deciding d ON d.repo = p.repo AND d.number = p.number AND d.rn = 1 WHERE p.state = 'open'",
)

CHANGED_VALUES_SQL = _with(
    _TEMPLATED + "," + _RUNS + r""",
pieces AS (SELECT run_id, template_id, regexp_extract_all(line, '[^\s]*[0-9][^\s]*') AS v FROM templated),
places AS (SELECT DISTINCT template_id, unnest(range(1, len(v) + 1)) AS position FROM pieces),
agreed AS (
  SELECT x.run_id, x.template_id, p.position,
         CASE WHEN count(x.v[p.position]) = count(*) AND count(DISTINCT x.v[p.position]) = 1 THEN min(x.v[p.position]) END AS value
  FROM pieces x JOIN places p ON p.template_id = x.template_id GROUP BY ALL
),
placed AS (
  SELECT a.*, r.workflow_id, r.base_branch,
         row_number() OVER (PARTITION BY r.workflow_id, r.base_branch, a.template_id, a.position ORDER BY r.created_at, r.run_id) AS place
  FROM agreed a JOIN runs r ON r.run_id = a.run_id WHERE r.base_branch IS NOT NULL
),
changed AS (
  SELECT n.*, b.value AS previous_value FROM placed n
  JOIN placed b USING (workflow_id, base_branch, template_id, position) WHERE b.place = n.place - 1 AND b.value <> n.value
),
held AS (
  SELECT c.run_id, c.template_id, c.position, c.previous_value, c.value, c.place - 1 - coalesce(max(o.place), 0) AS held_runs
  FROM changed c LEFT JOIN placed o
    ON o.workflow_id = c.workflow_id AND o.base_branch = c.base_branch AND o.template_id = c.template_id AND o.position = c.position
   AND o.place < c.place AND o.value IS DISTINCT FROM c.previous_value
  GROUP BY c.run_id, c.template_id, c.position, c.previous_value, c.value, c.place
)""",
    "SELECT run_id, template_id, position::INT AS position, previous_value, value, held_runs::BIGINT AS held_runs FROM held WHERE held_runs >= 2",
)

TIME_CHANGES_SQL = _with(
    _RESOLVED + r""",
timed AS (
  SELECT run_id, template_id,
         coalesce(epoch_us(lead(ts) OVER (PARTITION BY run_id ORDER BY line_no)) - epoch_us(ts), 0) AS micros
  FROM templated WHERE ts IS NOT NULL
),
spent AS (SELECT run_id, template_id, sum(micros) AS micros FROM timed GROUP BY ALL),
both_sides AS (
  SELECT * FROM pairs WHERE run_id IN (SELECT run_id FROM spent) AND baseline_run_id IN (SELECT run_id FROM spent)
),
keys AS (
  SELECT DISTINCT p.run_id, p.baseline_run_id, s.template_id
  FROM both_sides p JOIN spent s ON s.run_id = p.run_id OR s.run_id = p.baseline_run_id
)""",
    "SELECT k.run_id, k.template_id, coalesce(b.micros, 0)::BIGINT AS previous_micros, coalesce(c.micros, 0)::BIGINT AS current_micros, "
    "(coalesce(c.micros, 0) - coalesce(b.micros, 0))::BIGINT AS delta_micros FROM keys k "
    "LEFT JOIN spent b ON b.run_id = k.baseline_run_id AND b.template_id = k.template_id "
    "LEFT JOIN spent c ON c.run_id = k.run_id AND c.template_id = k.template_id",
)
