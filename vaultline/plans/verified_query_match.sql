-- Closest verified question per asked question by token Jaccard (>= 0.5), ties by vq_id.
WITH a AS (
  SELECT question, list_distinct(list_filter(regexp_split_to_array(lower(question), '[^\p{L}\p{Nd}]+'), lambda x: x <> '')) AS ta
  FROM (SELECT DISTINCT question FROM agent_evals)
), v AS (
  SELECT vq_id, metric, dimension,
         list_distinct(list_filter(regexp_split_to_array(lower(question), '[^\p{L}\p{Nd}]+'), lambda x: x <> '')) AS tv
  FROM verified_queries
), j AS (
  SELECT a.question, v.vq_id, v.metric, v.dimension,
         len(list_intersect(ta, tv)) / (len(ta) + len(tv) - len(list_intersect(ta, tv))) AS jaccard
  FROM a CROSS JOIN v WHERE len(list_intersect(ta, tv)) > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY question ORDER BY jaccard DESC, vq_id ASC) AS rnk FROM j
)
SELECT question, vq_id, metric, dimension, jaccard FROM r WHERE rnk = 1 AND jaccard >= 0.5
