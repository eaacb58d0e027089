-- Per risk tier: customers, their flagged volume, open disputes and unreviewed alerts.
WITH c AS (
  SELECT customer_id,
         CASE WHEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) IN ('LOW','MEDIUM','HIGH')
              THEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) END AS risk_tier
  FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), t AS (
  SELECT customer_id, sum(CASE WHEN is_flagged THEN amount ELSE 0.0 END) AS fv
  FROM (SELECT * FROM card_transactions
        QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
  GROUP BY customer_id
), d AS (
  SELECT customer_id, count(*) AS od
  FROM (SELECT * FROM txn_disputes
        QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY status_changed_at DESC) = 1)
  WHERE dispute_closed_at IS NULL GROUP BY customer_id
), a AS (
  SELECT customer_id, count(*) AS ua FROM (SELECT DISTINCT * FROM fraud_alerts)
  WHERE is_reviewed IS NOT TRUE GROUP BY customer_id
)
SELECT c.risk_tier, count(*)::BIGINT AS customers, coalesce(sum(t.fv), 0.0) AS flagged_volume,
       coalesce(sum(d.od), 0)::BIGINT AS open_disputes, coalesce(sum(a.ua), 0)::BIGINT AS unreviewed_alerts
FROM c LEFT JOIN t USING (customer_id) LEFT JOIN d USING (customer_id) LEFT JOIN a USING (customer_id)
GROUP BY c.risk_tier
