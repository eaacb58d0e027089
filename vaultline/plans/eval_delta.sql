-- Each metric's change against the next lower version, and the tool-selection target gap.
WITH g AS (SELECT DISTINCT ON (eval_id) *, CASE WHEN selected_tool = expected_tool THEN 1.0 ELSE 0.0 END AS tool_selection FROM agent_evals), s AS (
  SELECT run_version, metric, avg(value) AS score, count(value)::BIGINT AS n FROM (
    SELECT run_version, 'answer_correctness' AS metric, answer_correctness AS value FROM g
    UNION ALL SELECT run_version, 'logical_consistency', logical_consistency FROM g
    UNION ALL SELECT run_version, 'tool_execution', tool_execution FROM g
    UNION ALL SELECT run_version, 'tool_selection', tool_selection FROM g)
  GROUP BY run_version, metric
),
d AS (SELECT *, lag(score) OVER (PARTITION BY metric ORDER BY regexp_extract(run_version, '^v(\d+)', 1)::INTEGER) AS prev_score FROM s)
SELECT run_version, metric, score, prev_score, score - prev_score AS delta,
       CASE WHEN metric = 'tool_selection' THEN 0.85 - score END AS target_gap
FROM d
