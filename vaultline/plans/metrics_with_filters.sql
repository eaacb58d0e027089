-- March transactions of customers at medium or high risk, by channel.
WITH t AS (
  SELECT *, upper(nullif(regexp_replace(channel, '^\s+|\s+$', '', 'g'), '')) AS ch FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT customer_id, upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) AS tier FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT ch AS channel, count(*) AS txn_count, sum(amount) AS txn_volume,
       sum(CASE WHEN is_flagged THEN amount ELSE 0.0 END) AS flagged_volume
FROM t JOIN c USING (customer_id)
WHERE tier IN ('MEDIUM', 'HIGH') AND txn_timestamp >= TIMESTAMP '2025-03-01'
  AND txn_timestamp < TIMESTAMP '2025-04-01'
GROUP BY ch
