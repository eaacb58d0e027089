-- Per merchant (trimmed, upper case): transactions, flagged count, flagged volume and share.
WITH t AS (
  SELECT *, upper(nullif(regexp_replace(merchant, '^\s+|\s+$', '', 'g'), '')) AS m FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
)
SELECT m AS merchant, count(*)::BIGINT AS txn_count, count(*) FILTER (WHERE is_flagged)::BIGINT AS flagged_count,
       sum(CASE WHEN is_flagged THEN amount ELSE 0.0 END) AS flagged_volume,
       count(*) FILTER (WHERE is_flagged) / count(*) AS flagged_share
FROM t GROUP BY m
