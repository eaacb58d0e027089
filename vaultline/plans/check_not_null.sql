-- Null rows per column of the raw customer feed.
WITH n AS (
  SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
         count(*) FILTER (WHERE first_name IS NULL) AS first_name,
         count(*) FILTER (WHERE last_name IS NULL) AS last_name,
         count(*) FILTER (WHERE email IS NULL) AS email,
         count(*) FILTER (WHERE phone IS NULL) AS phone,
         count(*) FILTER (WHERE city IS NULL) AS city,
         count(*) FILTER (WHERE state IS NULL) AS state,
         count(*) FILTER (WHERE region IS NULL) AS region,
         count(*) FILTER (WHERE risk_tier IS NULL) AS risk_tier,
         count(*) FILTER (WHERE kyc_status IS NULL) AS kyc_status,
         count(*) FILTER (WHERE created_at IS NULL) AS created_at,
         count(*) FILTER (WHERE updated_at IS NULL) AS updated_at
  FROM bank_customers
)
SELECT column_name, null_rows::BIGINT AS null_rows, null_rows = 0 AS passed
FROM (UNPIVOT n ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
