-- Rows read and distinct rows of each landed raw table.
SELECT 'bank_customers' AS table_name, (SELECT count(*) FROM bank_customers)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_customers))::BIGINT AS rows_distinct
UNION ALL SELECT 'card_transactions', (SELECT count(*) FROM card_transactions), (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions))
UNION ALL SELECT 'txn_disputes', (SELECT count(*) FROM txn_disputes), (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_disputes))
UNION ALL SELECT 'fraud_alerts', (SELECT count(*) FROM fraud_alerts), (SELECT count(*) FROM (SELECT DISTINCT * FROM fraud_alerts))
UNION ALL SELECT 'support_tickets', (SELECT count(*) FROM support_tickets), (SELECT count(*) FROM (SELECT DISTINCT * FROM support_tickets))
UNION ALL SELECT 'doc_uploads', (SELECT count(*) FROM doc_uploads), (SELECT count(*) FROM (SELECT DISTINCT * FROM doc_uploads))
UNION ALL SELECT 'doc_ledger', (SELECT count(*) FROM doc_ledger), (SELECT count(*) FROM (SELECT DISTINCT * FROM doc_ledger))
UNION ALL SELECT 'metering_intervals', (SELECT count(*) FROM metering_intervals), (SELECT count(*) FROM (SELECT DISTINCT * FROM metering_intervals))
UNION ALL SELECT 'agent_replies', (SELECT count(*) FROM agent_replies), (SELECT count(*) FROM (SELECT DISTINCT * FROM agent_replies))
UNION ALL SELECT 'agent_evals', (SELECT count(*) FROM agent_evals), (SELECT count(*) FROM (SELECT DISTINCT * FROM agent_evals))
UNION ALL SELECT 'role_pages', (SELECT count(*) FROM role_pages), (SELECT count(*) FROM (SELECT DISTINCT * FROM role_pages))
UNION ALL SELECT 'verified_queries', (SELECT count(*) FROM verified_queries), (SELECT count(*) FROM (SELECT DISTINCT * FROM verified_queries))
