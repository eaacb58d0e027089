-- Transaction count, volume and flagged volume by customer region and risk tier.
WITH t AS (
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT customer_id, upper(nullif(regexp_replace(region, '^\s+|\s+$', '', 'g'), '')) AS region,
         CASE WHEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) IN ('LOW','MEDIUM','HIGH')
              THEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) END AS risk_tier
  FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT c.region, c.risk_tier, count(*)::BIGINT AS txn_count, sum(t.amount) AS txn_volume,
       sum(CASE WHEN t.is_flagged THEN t.amount ELSE 0.0 END) AS flagged_volume
FROM t LEFT JOIN c ON t.customer_id = c.customer_id
GROUP BY c.region, c.risk_tier
