-- One row per open dispute with what an investigator looks up for it.
WITH t AS (
  SELECT *, upper(nullif(regexp_replace(merchant, '^\s+|\s+$', '', 'g'), '')) AS shop FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT customer_id, upper(nullif(regexp_replace(kyc_status, '^\s+|\s+$', '', 'g'), '')) AS kyc_status,
         CASE WHEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) IN ('LOW','MEDIUM','HIGH')
              THEN upper(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g')) END AS risk_tier
  FROM bank_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), d AS (
  SELECT n.dispute_id, n.txn_id, coalesce(n.customer_id, t.customer_id) AS customer_id, n.dispute_opened_at,
         n.dispute_closed_at, upper(nullif(regexp_replace(n.reason_code, '^\s+|\s+$', '', 'g'), '')) AS reason_code,
         date_diff('day', n.dispute_opened_at::DATE, (SELECT max(status_changed_at) FROM txn_disputes)::DATE) AS dispute_days_open,
         t.amount, t.shop AS merchant, t.txn_timestamp
  FROM (SELECT * FROM txn_disputes
        QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY status_changed_at DESC) = 1) n
  LEFT JOIN t USING (txn_id)
), a AS (SELECT DISTINCT * FROM fraud_alerts), s AS (SELECT DISTINCT * FROM support_tickets),
forms AS (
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
)
SELECT dispute_id, d.customer_id, d.txn_id, reason_code, dispute_days_open, amount, merchant, risk_tier, c.kyc_status,
       (SELECT count(*) FROM d e WHERE e.customer_id = d.customer_id AND e.dispute_opened_at < d.dispute_opened_at) AS earlier_disputes,
       (SELECT max(model_score) FROM a WHERE a.txn_id = d.txn_id AND model_score BETWEEN 0 AND 1) AS txn_alert_score,
       (SELECT count(*) FROM a WHERE a.customer_id = d.customer_id AND is_reviewed IS NOT TRUE) AS unreviewed_alerts,
       coalesce((SELECT list(ticket_id ORDER BY ticket_id) FROM s
                 WHERE s.customer_id = d.customer_id AND created_at >= txn_timestamp), []) AS ticket_ids,
       coalesce((SELECT list(relative_path ORDER BY relative_path) FROM forms
                 WHERE forms.customer_id = d.customer_id), []) AS form_paths
FROM d LEFT JOIN c USING (customer_id) WHERE dispute_closed_at IS NULL
