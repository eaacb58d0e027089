-- For every usable vector, its five most similar other vectors by cosine.
WITH e AS (
  SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0
), d AS (
  SELECT len(v) AS dim FROM e GROUP BY dim ORDER BY count(*) DESC, dim ASC LIMIT 1
), u AS (
  SELECT vec_id, v FROM e WHERE len(v) = (SELECT dim FROM d) AND list_dot_product(v, v) > 0
), p AS (
  SELECT a.vec_id, b.vec_id AS neighbor_id, list_cosine_similarity(a.v, b.v) AS cosine
  FROM u a JOIN u b ON a.vec_id <> b.vec_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY round(cosine, 12) DESC, neighbor_id ASC) AS rnk FROM p
)
SELECT vec_id, rnk::INTEGER AS rank, neighbor_id, cosine FROM r WHERE rnk <= 5
