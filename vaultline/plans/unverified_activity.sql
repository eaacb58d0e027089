-- Transactions per customer and identity status at their time, verified ones left out.
WITH t AS (
  SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
), v AS (
  SELECT DISTINCT customer_id, updated_at, upper(nullif(regexp_replace(kyc_status, '^\s+|\s+$', '', 'g'), '')) AS status
  FROM bank_customers
), held AS (
  SELECT t.customer_id, t.amount, t.txn_timestamp, v.status AS status_then
  FROM t ASOF LEFT JOIN v ON t.customer_id = v.customer_id AND t.txn_timestamp >= v.updated_at
), latest AS (SELECT customer_id, arg_max(struct_pack(s := status), updated_at).s AS status_now FROM v GROUP BY customer_id)
SELECT customer_id, status_then, count(*) AS txn_count, sum(amount) AS txn_volume,
       min(txn_timestamp) AS first_txn_at, max(txn_timestamp) AS last_txn_at, any_value(status_now) AS status_now
FROM held LEFT JOIN latest USING (customer_id) WHERE status_then IS DISTINCT FROM 'VERIFIED'
GROUP BY customer_id, status_then
