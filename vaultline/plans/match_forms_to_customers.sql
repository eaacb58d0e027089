-- Customers who share a name, e-mail address or phone number with an identity form.
WITH newest AS (
  SELECT relative_path, content_text FROM doc_uploads
  QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY last_modified DESC, upload_id DESC) = 1
), sides AS (
  SELECT relative_path AS id, 'form' AS side, NULL AS kyc_status,
         regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*Full name[ \t]*:([^\n]*)', 1) AS name,
         regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*Email[ \t]*:([^\n]*)', 1) AS email,
         regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*Phone[ \t]*:([^\n]*)', 1), '[^0-9]', '', 'g') AS d
  FROM newest WHERE relative_path LIKE 'kyc/%' AND content_text IS NOT NULL
  UNION ALL
  SELECT * FROM (
    SELECT customer_id, 'customer', upper(nullif(regexp_replace(kyc_status, '^\s+|\s+$', '', 'g'), '')),
           nullif(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') || ' '
           || nullif(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), ''), email, regexp_replace(phone, '[^0-9]', '', 'g')
    FROM bank_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)
), folded AS (
  SELECT id, side, kyc_status,
         lower(nullif(trim(regexp_replace(name, '\s+', ' ', 'g')), '')) AS name,
         lower(nullif(trim(regexp_replace(email, '\s+', ' ', 'g')), '')) AS email,
         CASE WHEN length(d) = 11 AND d[1] = '1' THEN d[2:] WHEN length(d) >= 10 THEN d END AS phone
  FROM sides
), forms AS (SELECT * FROM folded WHERE side = 'form')
SELECT f.id AS relative_path, c.id AS customer_id, coalesce(f.name = c.name, false) AS name_match,
       coalesce(f.email = c.email, false) AS email_match, coalesce(f.phone = c.phone, false) AS phone_match,
       c.kyc_status
FROM forms f LEFT JOIN (SELECT * FROM folded WHERE side = 'customer') c
  ON coalesce(f.name = c.name, false) OR coalesce(f.email = c.email, false) OR coalesce(f.phone = c.phone, false)
