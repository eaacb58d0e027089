-- Unreviewed alerts scoring 0.8..1, highest score first, with customer tier and KYC status.
WITH a AS (SELECT DISTINCT * FROM fraud_alerts),
c AS (
  SELECT customer_id,
         CASE WHEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) IN ('LOW','MEDIUM','HIGH')
              THEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) END AS risk_tier,
         nullif(regexp_replace(kyc_status, '^\s+|\s+$', '', 'g'), '') AS kyc_status
  FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT row_number() OVER (ORDER BY a.model_score DESC, a.created_at DESC, a.alert_id ASC)::BIGINT AS queue_position,
       a.alert_id, a.customer_id, upper(nullif(regexp_replace(a.alert_type, '^\s+|\s+$', '', 'g'), '')) AS alert_type,
       a.model_score, a.created_at, c.risk_tier, c.kyc_status
FROM a LEFT JOIN c ON a.customer_id = c.customer_id
WHERE a.is_reviewed IS NOT TRUE AND a.model_score BETWEEN 0.8 AND 1
