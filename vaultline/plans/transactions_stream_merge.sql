-- Final transaction fact of the stream: newest version of every txn_id.
SELECT txn_id, customer_id, amount,
       upper(nullif(regexp_replace(merchant, '^\s+|\s+$', '', 'g'), '')) AS merchant,
       upper(nullif(regexp_replace(channel, '^\s+|\s+$', '', 'g'), '')) AS channel,
       txn_timestamp, is_flagged, ingested_at
FROM card_transactions
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
