-- The answer to every curated question, one row per value of its dimension.
WITH c AS (
  SELECT customer_id, upper(nullif(regexp_replace(region, '^\s+|\s+$', '', 'g'), '')) AS region,
         upper(nullif(regexp_replace(kyc_status, '^\s+|\s+$', '', 'g'), '')) AS kyc_status,
         CASE WHEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) IN ('LOW','MEDIUM','HIGH')
              THEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) END AS risk_tier
  FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), t AS (
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
), d AS (
  SELECT * FROM txn_disputes
  QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY status_changed_at DESC) = 1
), facts AS (
  SELECT customer_id, 'channel' AS own, upper(nullif(regexp_replace(channel, '^\s+|\s+$', '', 'g'), '')) AS kind,
         unnest([{'m': 'flagged_volume', 'v': CASE WHEN is_flagged THEN amount ELSE 0 END},
                 {'m': 'txn_volume', 'v': amount}, {'m': 'avg_amount', 'v': amount}], recursive := true) FROM t
  UNION ALL
  SELECT customer_id, 'none', NULL, 'open_disputes', (dispute_closed_at IS NULL)::INT FROM d
  UNION ALL
  SELECT customer_id, 'alert_type', upper(nullif(regexp_replace(alert_type, '^\s+|\s+$', '', 'g'), '')),
         unnest([{'m': 'alert_count', 'v': 1.0},
                 {'m': 'unreviewed_alerts', 'v': (is_reviewed IS NOT TRUE)::INT}], recursive := true)
  FROM (SELECT DISTINCT * FROM fraud_alerts)
), sliced AS (
  SELECT q.vq_id, f.m, f.v,
         CASE q.dimension WHEN 'customer_id' THEN f.customer_id WHEN 'risk_tier' THEN c.risk_tier
              WHEN 'region' THEN c.region WHEN f.own THEN f.kind END AS dimension_value
  FROM verified_queries q JOIN facts f ON f.m = q.metric LEFT JOIN c USING (customer_id)
  WHERE q.dimension IS NULL OR q.dimension IN ('customer_id', 'risk_tier', 'region', f.own)
)
SELECT vq_id, dimension_value, CASE WHEN m = 'avg_amount' THEN avg(v) ELSE sum(v) END::DOUBLE AS answer,
       NULL::VARCHAR AS answer_text
FROM sliced GROUP BY vq_id, m, dimension_value
UNION ALL
SELECT vq_id, customer_id, NULL, kyc_status FROM verified_queries, c
WHERE metric = 'kyc_status' AND dimension = 'customer_id'
