-- Cleaned customer dimension: one current row per customer.
WITH cur AS (
  SELECT * FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT nullif(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS customer_id,
       nullif(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') AS first_name,
       nullif(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') AS last_name,
       lower(nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '')) AS email,
       nullif(regexp_replace(phone, '^\s+|\s+$', '', 'g'), '') AS phone,
       nullif(regexp_replace(city, '^\s+|\s+$', '', 'g'), '') AS city,
       nullif(regexp_replace(state, '^\s+|\s+$', '', 'g'), '') AS state,
       upper(nullif(regexp_replace(region, '^\s+|\s+$', '', 'g'), '')) AS region,
       CASE WHEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) IN ('LOW','MEDIUM','HIGH')
            THEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) END AS risk_tier,
       upper(nullif(regexp_replace(kyc_status, '^\s+|\s+$', '', 'g'), '')) AS kyc_status,
       created_at, updated_at
FROM cur
