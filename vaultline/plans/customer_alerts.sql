-- Each customer's alerts, newest first; out-of-range scores become null.
WITH a AS (SELECT DISTINCT * FROM fraud_alerts)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, alert_id DESC)::INTEGER AS rank,
       alert_id, upper(nullif(regexp_replace(alert_type, '^\s+|\s+$', '', 'g'), '')) AS alert_type,
       CASE WHEN model_score BETWEEN 0 AND 1 THEN model_score END AS model_score,
       created_at, is_reviewed
FROM a
