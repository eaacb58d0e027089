-- Processing ledger after all arrivals: newest version per path, type, parse mode, status and chunk count.
WITH n AS (
  SELECT * FROM doc_uploads
  QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY last_modified DESC, upload_id DESC) = 1
), s AS (
  SELECT *, CASE split_part(relative_path, '/', 1) WHEN 'kyc' THEN 'KYC_FORM' WHEN 'policy' THEN 'POLICY'
                 WHEN 'statements' THEN 'STATEMENT' END AS doc_type,
         CASE WHEN lower(relative_path) LIKE '%scanned%' THEN 'OCR' ELSE 'LAYOUT' END AS parse_mode,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(content_text,
           '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '[EMAIL]', 'g'),
           '\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} [0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}', '[PHONE_NUMBER]', 'g'),
           '[0-9]{3}-[0-9]{2}-[0-9]{4}', '[SSN]', 'g'),
           '(?i)(^|\n)([ \t]*(?:full name|account holder)[ \t]*:)[^\n]*', '\1\2 [NAME]', 'g'),
           '(?i)(^|\n)([ \t]*address[ \t]*:)[^\n]*', '\1\2 [ADDRESS]', 'g') AS t
  FROM n
), st AS (
  SELECT *, CASE WHEN parse_mode = 'OCR' OR nullif(regexp_replace(content_text, '^\s+|\s+$', '', 'g'), '') IS NULL
                 THEN 'REVIEW' ELSE 'PROCESSED' END AS status
  FROM s
)
SELECT relative_path, upload_id, last_modified, doc_type, parse_mode, status,
       (CASE WHEN status = 'PROCESSED' AND length(t) > 0 THEN ceil(greatest(length(t) - 200, 1) / 800) ELSE 0 END)::BIGINT AS chunk_count
FROM st
