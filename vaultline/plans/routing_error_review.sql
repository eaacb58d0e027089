WITH results AS (
  SELECT DISTINCT ON (eval_id) *, CAST(substr(run_version, 2) AS INT) AS number,
         selected_tool IS DISTINCT FROM expected_tool AS wrong
  FROM agent_evals WHERE regexp_full_match(run_version, 'v[0-9]+')
), judged AS (
  SELECT question_id, number, run_version, bool_or(wrong) AS wrong
  FROM results GROUP BY question_id, number, run_version
), per_version AS (
  SELECT *, lead(wrong) OVER w AS previous, row_number() OVER w AS age
  FROM judged WINDOW w AS (PARTITION BY question_id ORDER BY number DESC)
), status AS (
  SELECT question_id, CASE WHEN NOT wrong THEN 'FIXED' WHEN NOT previous THEN 'REGRESSED'
                           ELSE 'OPEN' END AS status
  FROM per_version WHERE age = 1
), wrong_ones AS (
  SELECT question_id, list(run_version ORDER BY number) AS wrong_versions
  FROM per_version WHERE wrong GROUP BY question_id
)
SELECT question_id, min(question) AS question, min(expected_tool) AS expected_tool,
       any_value(wrong_versions) AS wrong_versions,
       count(*) FILTER (wrong AND answer_correctness = 1) AS lucky_results,
       any_value(status) AS status
FROM results JOIN wrong_ones USING (question_id) JOIN status USING (question_id)
GROUP BY question_id
