WITH changes AS (
    SELECT 'dim_customers' AS mart_name, customer_id AS key, updated_at AS changed_at FROM bank_customers
    UNION ALL SELECT 'fct_transactions', txn_id::VARCHAR, ingested_at FROM card_transactions
    UNION ALL SELECT 'fct_disputes', dispute_id::VARCHAR, status_changed_at FROM txn_disputes
    UNION ALL SELECT 'fct_fraud_alerts', alert_id::VARCHAR, created_at FROM fraud_alerts
    UNION ALL SELECT 'fct_support_tickets', ticket_id::VARCHAR, created_at FROM support_tickets
), keys AS (
    SELECT mart_name, key, bool_or(changed_at < TIMESTAMP '2025-07-01') AS early,
           bool_or(changed_at >= TIMESTAMP '2025-07-01') AS late
    FROM changes GROUP BY ALL
)
SELECT mart_name, count(*) FILTER (early) AS rows_before,
       count(*) FILTER (late AND NOT early) AS inserted,
       count(*) FILTER (late AND early) AS updated, count(*) AS row_count
FROM keys GROUP BY mart_name
