-- Results per version, expected tool and selected tool (NONE when missing).
WITH g AS (SELECT DISTINCT ON (eval_id) *, CASE WHEN selected_tool = expected_tool THEN 1.0 ELSE 0.0 END AS tool_selection FROM agent_evals)
SELECT run_version, expected_tool, coalesce(selected_tool, 'NONE') AS selected, count(*)::BIGINT AS results
FROM g GROUP BY ALL
