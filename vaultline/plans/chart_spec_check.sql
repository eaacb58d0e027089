-- Chart blocks: whether a spec string exists, parses as a JSON object, and its mark.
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
e AS (SELECT reply_id, unnest(kept) AS b, unnest(range(0, len(kept))) AS i FROM k WHERE len(kept) > 0),
c AS (SELECT reply_id, i AS block_index,
             coalesce(json_type(b, '$.chart.chart_spec') = 'VARCHAR' AND length(b->>'$.chart.chart_spec') > 0, false) AS has_spec,
             b->>'$.chart.chart_spec' AS spec
      FROM e WHERE b->>'$.type' = 'chart'),
v AS (SELECT *, CASE WHEN has_spec AND json_valid(spec) THEN spec END AS vs FROM c),
w AS (SELECT *, coalesce(json_type(vs) = 'OBJECT', false) AS spec_valid FROM v)
SELECT reply_id, block_index::INTEGER AS block_index, has_spec, spec_valid,
       CASE WHEN spec_valid AND json_type(vs, '$.mark') = 'VARCHAR' THEN vs->>'$.mark' END AS mark
FROM w
