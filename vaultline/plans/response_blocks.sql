-- One row per renderable block; a placeholder or error row when a reply has none.
WITH r AS (SELECT DISTINCT ON (reply_id) * FROM agent_replies),
p AS (
  SELECT r.* EXCLUDE (response_json),
         coalesce(json_valid(response_json) AND json_type(CASE WHEN json_valid(response_json) THEN response_json END) = 'OBJECT', false) AS ok,
         CASE WHEN json_valid(response_json) THEN response_json END AS response_json,
         try((request_json->>'$.thread_id')::BIGINT) AS old_thread,
         try((request_json->>'$.parent_message_id')::BIGINT) AS old_parent
  FROM r
),
k AS (
  SELECT p.*, CASE WHEN ok AND json_type(response_json, '$.content') = 'ARRAY'
                   THEN list_filter(json_extract(response_json, '$.content[*]'),
                                    lambda b: (b->>'$.type') IN ('text', 'table', 'chart'))
                   ELSE []::JSON[] END AS kept
  FROM p
),
e AS (SELECT reply_id, unnest(kept) AS b, unnest(range(0, len(kept))) AS i FROM k WHERE len(kept) > 0)
SELECT reply_id, i::INTEGER AS block_index, b->>'$.type' AS block_type,
       CASE WHEN b->>'$.type' = 'text' THEN b->>'$.text' END AS text,
       CASE WHEN b->>'$.type' = 'table' THEN b->>'$.table.title' END AS table_title,
       CASE WHEN b->>'$.type' = 'chart' THEN b->>'$.chart.chart_spec' END AS chart_spec
FROM e
UNION ALL
SELECT reply_id, 0, CASE WHEN ok THEN 'placeholder' ELSE 'error' END, NULL, NULL, NULL
FROM k WHERE len(kept) = 0
