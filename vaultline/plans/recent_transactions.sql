-- The 50 newest current transactions of every customer, ranked.
WITH cur AS (
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY txn_timestamp DESC, txn_id DESC) AS rnk
  FROM cur
)
SELECT customer_id, rnk::INTEGER AS rank, txn_id, txn_timestamp, amount,
       upper(nullif(regexp_replace(merchant, '^\s+|\s+$', '', 'g'), '')) AS merchant,
       upper(nullif(regexp_replace(channel, '^\s+|\s+$', '', 'g'), '')) AS channel,
       is_flagged
FROM r WHERE rnk <= 50
