-- Declared data tests on the staged customer view (raw rows, text trimmed).
WITH stg AS (
  SELECT regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS customer_id,
         regexp_replace(risk_tier, '^\s+|\s+$', '', 'g') AS risk_tier
  FROM bank_customers
), r AS (
  SELECT 'unique' AS test_name, 'customer_id' AS column_name,
         (SELECT count(*) FROM (SELECT customer_id FROM stg WHERE customer_id IS NOT NULL
                                GROUP BY customer_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'not_null', 'customer_id', (SELECT count(*) FROM stg WHERE customer_id IS NULL)
  UNION ALL
  SELECT 'accepted_values', 'risk_tier',
         (SELECT count(*) FROM stg WHERE risk_tier IS NOT NULL AND upper(risk_tier) NOT IN ('LOW','MEDIUM','HIGH'))
)
SELECT test_name, 'stg_customers' AS table_name, column_name, failures::BIGINT AS failures,
       failures = 0 AS passed
FROM r
