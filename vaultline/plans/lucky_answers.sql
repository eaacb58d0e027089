-- Share of correct answers despite the wrong tool, per version.
WITH g AS (SELECT DISTINCT ON (eval_id) *, CASE WHEN selected_tool = expected_tool THEN 1.0 ELSE 0.0 END AS tool_selection FROM agent_evals)
SELECT run_version, count(*)::BIGINT AS results,
       count(*) FILTER (WHERE answer_correctness = 1 AND tool_selection = 0)::BIGINT AS lucky,
       count(*) FILTER (WHERE answer_correctness = 1 AND tool_selection = 0) / count(*) AS lucky_share
FROM g GROUP BY run_version
