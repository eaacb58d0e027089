-- Open current disputes per reason code and age bucket of days open.
WITH as_of AS (SELECT max(status_changed_at) AS t FROM txn_disputes),
d AS (
  SELECT *, upper(nullif(regexp_replace(reason_code, '^\s+|\s+$', '', 'g'), '')) AS rc,
         date_diff('day', dispute_opened_at::DATE, coalesce(dispute_closed_at::DATE, (SELECT t FROM as_of)::DATE)) AS days
  FROM txn_disputes
  QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY status_changed_at DESC) = 1
)
SELECT rc AS reason_code,
       CASE WHEN days >= 91 THEN '90+' WHEN days >= 61 THEN '61-90' WHEN days >= 31 THEN '31-60'
            WHEN days >= 0 THEN '0-30' END AS age_bucket,
       count(*)::BIGINT AS open_disputes, max(days)::BIGINT AS max_days_open
FROM d WHERE dispute_closed_at IS NULL GROUP BY ALL
