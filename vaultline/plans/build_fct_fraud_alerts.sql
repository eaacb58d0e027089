-- Alert fact: one row per alert, scores outside 0..1 nulled and marked invalid.
SELECT alert_id, customer_id, txn_id,
       upper(nullif(regexp_replace(alert_type, '^\s+|\s+$', '', 'g'), '')) AS alert_type,
       CASE WHEN model_score BETWEEN 0 AND 1 THEN model_score END AS model_score,
       (model_score IS NULL OR model_score BETWEEN 0 AND 1) AS score_valid,
       created_at, is_reviewed
FROM (SELECT DISTINCT * FROM fraud_alerts)
