-- Customers whose first, last or full name contains 'ka' (any case), first 20 by id.
WITH cur AS (
  SELECT * FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), c AS (
  SELECT nullif(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS customer_id,
         nullif(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') AS first_name,
         nullif(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') AS last_name,
         nullif(regexp_replace(region, '^\s+|\s+$', '', 'g'), '') AS region,
         CASE WHEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) IN ('LOW','MEDIUM','HIGH')
              THEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) END AS risk_tier
  FROM cur
)
SELECT customer_id, first_name, last_name, region, risk_tier FROM c
WHERE coalesce(lower(first_name) LIKE '%ka%' OR lower(last_name) LIKE '%ka%'
               OR lower(first_name || ' ' || last_name) LIKE '%ka%', false)
ORDER BY customer_id LIMIT 20
