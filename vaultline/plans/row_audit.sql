-- Rows and distinct entity keys of the five seed feeds.
SELECT 'bank_customers' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT customer_id)::BIGINT AS entity_count FROM bank_customers
UNION ALL SELECT 'card_transactions', count(*), count(DISTINCT txn_id) FROM card_transactions
UNION ALL SELECT 'txn_disputes', count(*), count(DISTINCT dispute_id) FROM txn_disputes
UNION ALL SELECT 'fraud_alerts', count(*), count(DISTINCT alert_id) FROM fraud_alerts
UNION ALL SELECT 'support_tickets', count(*), count(DISTINCT ticket_id) FROM support_tickets
