-- One row per reply: parse flag, carried thread and message ids, kept block counts.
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
)
SELECT reply_id, session_thread, ok AS parse_ok,
       CASE WHEN ok AND json_exists(response_json, '$.metadata.thread_id')
            THEN try((response_json->>'$.metadata.thread_id')::BIGINT) ELSE old_thread END AS thread_id,
       CASE WHEN ok AND json_exists(response_json, '$.metadata.assistant_message_id')
            THEN try((response_json->>'$.metadata.assistant_message_id')::BIGINT) ELSE old_parent END AS assistant_message_id,
       len(list_filter(kept, lambda b: (b->>'$.type') = 'text'))::INTEGER AS text_blocks,
       len(list_filter(kept, lambda b: (b->>'$.type') = 'table'))::INTEGER AS table_blocks,
       len(list_filter(kept, lambda b: (b->>'$.type') = 'chart'))::INTEGER AS chart_blocks,
       ok AND len(kept) = 0 AS placeholder
FROM k
