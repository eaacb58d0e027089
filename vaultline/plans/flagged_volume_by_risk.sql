-- Flagged volume and transaction count by the customer's risk tier.
WITH t AS (
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT customer_id,
         CASE WHEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) IN ('LOW','MEDIUM','HIGH')
              THEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) END AS risk_tier
  FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT c.risk_tier, coalesce(sum(CASE WHEN t.is_flagged THEN t.amount ELSE 0.0 END), 0.0) AS flagged_volume,
       count(*)::BIGINT AS txn_count
FROM t LEFT JOIN c ON t.customer_id = c.customer_id
GROUP BY c.risk_tier
