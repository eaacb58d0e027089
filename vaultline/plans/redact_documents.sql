-- Newest text of every document with e-mail, phone, SSN and labelled name/address lines redacted.
WITH newest AS (
  SELECT * FROM doc_uploads
  QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY last_modified DESC, upload_id DESC) = 1
)
SELECT relative_path, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(content_text,
         '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '[EMAIL]', 'g'),
         '\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} [0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}', '[PHONE_NUMBER]', 'g'),
         '[0-9]{3}-[0-9]{2}-[0-9]{4}', '[SSN]', 'g'),
         '(?i)(^|\n)([ \t]*(?:full name|account holder)[ \t]*:)[^\n]*', '\1\2 [NAME]', 'g'),
         '(?i)(^|\n)([ \t]*address[ \t]*:)[^\n]*', '\1\2 [ADDRESS]', 'g') AS redacted_text
FROM newest WHERE content_text IS NOT NULL
