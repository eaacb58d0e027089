-- Cells of kept table blocks, named by their column metadata.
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
t AS (SELECT reply_id, i AS block_index,
             json_extract_string(b, '$.table.result_set.resultSetMetaData.rowType[*].name') AS names,
             json_extract(b, '$.table.result_set.data[*]') AS rws
      FROM e WHERE b->>'$.type' = 'table'),
rw AS (SELECT reply_id, block_index, names, unnest(rws) AS rw, unnest(range(0, len(rws))) AS row_index
       FROM t WHERE len(names) > 0 AND len(rws) > 0),
cl AS (SELECT reply_id, block_index, names, row_index, json_extract_string(rw, '$[*]') AS cells FROM rw),
c AS (SELECT reply_id, block_index, names, row_index, unnest(cells) AS cell, unnest(range(0, len(cells))) AS column_index
      FROM cl WHERE len(cells) > 0)
SELECT reply_id, block_index::INTEGER AS block_index, row_index::INTEGER AS row_index,
       column_index::INTEGER AS column_index, names[column_index + 1] AS column_name, cell AS cell_value
FROM c WHERE column_index < len(names)
