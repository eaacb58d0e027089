-- All events of every customer in order of time.
WITH t AS (
  SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
), events AS (
  SELECT customer_id, txn_timestamp AS event_at, 'TRANSACTION' AS event_type, txn_id AS event_id, txn_id,
         amount, merchant AS detail FROM t
  UNION ALL
  SELECT coalesce(d.customer_id, t.customer_id), status_changed_at, 'DISPUTE', dispute_id, d.txn_id, NULL, dispute_status
  FROM (SELECT DISTINCT * FROM txn_disputes) d LEFT JOIN t USING (txn_id)
  UNION ALL
  SELECT customer_id, created_at, 'ALERT', alert_id, txn_id, NULL, alert_type FROM (SELECT DISTINCT * FROM fraud_alerts)
  UNION ALL
  SELECT customer_id, created_at, 'TICKET', ticket_id, NULL, NULL, channel FROM (SELECT DISTINCT * FROM support_tickets)
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY event_at, event_type, event_id) AS position,
       event_at, event_type, event_id, txn_id, amount,
       upper(nullif(regexp_replace(detail, '^\s+|\s+$', '', 'g'), '')) AS detail
FROM events WHERE customer_id IS NOT NULL
