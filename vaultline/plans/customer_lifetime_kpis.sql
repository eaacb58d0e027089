-- Lifetime KPIs per customer over current transactions.
WITH cur AS (
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
)
SELECT customer_id, count(*)::BIGINT AS txn_count, sum(amount) AS total_volume,
       count(*) FILTER (WHERE is_flagged)::BIGINT AS flagged_count,
       sum(CASE WHEN is_flagged THEN amount ELSE 0.0 END) AS flagged_volume,
       min(txn_timestamp) AS first_txn_at, max(txn_timestamp) AS last_txn_at
FROM cur GROUP BY customer_id
