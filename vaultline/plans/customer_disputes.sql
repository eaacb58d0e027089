-- Each customer's current disputes, newest opened first, with days open.
WITH as_of AS (SELECT max(status_changed_at) AS t FROM txn_disputes),
cur AS (
  SELECT * FROM txn_disputes
  QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY status_changed_at DESC) = 1
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY dispute_opened_at DESC, dispute_id DESC)::INTEGER AS rank,
       dispute_id, txn_id,
       upper(nullif(regexp_replace(reason_code, '^\s+|\s+$', '', 'g'), '')) AS reason_code,
       upper(nullif(regexp_replace(dispute_status, '^\s+|\s+$', '', 'g'), '')) AS dispute_status,
       dispute_opened_at,
       date_diff('day', dispute_opened_at::DATE, coalesce(dispute_closed_at::DATE, (SELECT t FROM as_of)::DATE))::BIGINT AS dispute_days_open
FROM cur WHERE customer_id IS NOT NULL
