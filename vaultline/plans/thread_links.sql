-- Each reply linked to the previous reply of its session, with a parent-id check.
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
t AS (
  SELECT reply_id, session_thread, sent_at, old_parent AS sent_parent,
         CASE WHEN ok THEN try((response_json->>'$.metadata.assistant_message_id')::BIGINT) END AS asst
  FROM p
), l AS (
  SELECT reply_id, session_thread,
         row_number() OVER w AS turn_no, lag(reply_id) OVER w AS prev_reply_id, sent_parent,
         lag(asst) OVER w AS prev_assistant_id
  FROM t WINDOW w AS (PARTITION BY session_thread ORDER BY sent_at, reply_id)
)
SELECT reply_id, session_thread, turn_no::INTEGER AS turn_no, prev_reply_id, sent_parent, prev_assistant_id,
       CASE WHEN turn_no = 1 THEN sent_parent IS NULL ELSE coalesce(sent_parent = prev_assistant_id, false) END AS link_ok
FROM l
