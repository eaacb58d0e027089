-- Count, volume and flagged count over each customer's 50 newest current transactions.
WITH cur AS (
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
), top AS (
  SELECT * FROM cur
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY txn_timestamp DESC, txn_id DESC) <= 50
)
SELECT customer_id, count(*)::BIGINT AS recent_txn_count, sum(amount) AS recent_volume,
       count(*) FILTER (WHERE is_flagged)::BIGINT AS recent_flagged_count
FROM top GROUP BY customer_id
