-- Dispute fact: current status joined to the current transaction, with days open.
WITH as_of AS (SELECT max(status_changed_at) AS t FROM txn_disputes),
d AS (
  SELECT * FROM txn_disputes
  QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY status_changed_at DESC) = 1
), t AS (
  SELECT txn_id, customer_id, amount FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
)
SELECT d.dispute_id, d.txn_id, coalesce(d.customer_id, t.customer_id) AS customer_id,
       upper(nullif(regexp_replace(d.reason_code, '^\s+|\s+$', '', 'g'), '')) AS reason_code,
       upper(nullif(regexp_replace(d.dispute_status, '^\s+|\s+$', '', 'g'), '')) AS dispute_status,
       d.dispute_opened_at, d.dispute_closed_at,
       date_diff('day', d.dispute_opened_at::DATE, coalesce(d.dispute_closed_at::DATE, (SELECT t FROM as_of)::DATE))::BIGINT AS dispute_days_open,
       t.amount, t.txn_id IS NOT NULL AS has_txn
FROM d LEFT JOIN t ON d.txn_id = t.txn_id
