-- What was known about a customer just before each transaction.
WITH t AS (
  SELECT txn_id, customer_id, txn_timestamp, amount,
         upper(nullif(regexp_replace(merchant, '^\s+|\s+$', '', 'g'), '')) AS merchant
  FROM card_transactions QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
), d AS (
  SELECT coalesce(d.customer_id, t.customer_id) AS customer_id, dispute_opened_at
  FROM (SELECT * FROM txn_disputes
        QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY status_changed_at DESC) = 1) d
  LEFT JOIN t USING (txn_id)
), opened AS (
  SELECT t.txn_id, count(d.dispute_opened_at) AS n FROM t LEFT JOIN d
    ON t.customer_id = d.customer_id AND d.dispute_opened_at < t.txn_timestamp GROUP BY t.txn_id
)
SELECT txn_id, customer_id, txn_timestamp, amount, count(*) OVER day AS txns_24h,
       avg(amount) OVER month AS mean_amount_30d,
       CASE WHEN merchant IS NOT NULL
            THEN txn_timestamp = min(txn_timestamp) OVER (PARTITION BY customer_id, merchant) END AS new_merchant,
       n AS earlier_disputes
FROM t JOIN opened USING (txn_id)
WINDOW day AS (PARTITION BY customer_id ORDER BY txn_timestamp
               RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       month AS (PARTITION BY customer_id ORDER BY txn_timestamp
                 RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
