-- Per path: 'fields' when any identity field was extracted, else 'text' when redacted text exists, else 'none'.
WITH newest AS (
  SELECT * FROM doc_uploads
  QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY last_modified DESC, upload_id DESC) = 1
),
f AS (SELECT relative_path, nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*Full name[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS full_name,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*Date of birth[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS date_of_birth,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*SSN[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS ssn,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*Address[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS address,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*Email[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS email,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*Phone[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS phone,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*ID type[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS id_type,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*ID number[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS id_number
      FROM newest WHERE relative_path LIKE 'kyc/%' AND content_text IS NOT NULL),
r AS (SELECT relative_path, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(content_text,
         '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '[EMAIL]', 'g'),
         '\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} [0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}', '[PHONE_NUMBER]', 'g'),
         '[0-9]{3}-[0-9]{2}-[0-9]{4}', '[SSN]', 'g'),
         '(?i)(^|\n)([ \t]*(?:full name|account holder)[ \t]*:)[^\n]*', '\1\2 [NAME]', 'g'),
         '(?i)(^|\n)([ \t]*address[ \t]*:)[^\n]*', '\1\2 [ADDRESS]', 'g') AS t FROM newest WHERE content_text IS NOT NULL)
SELECT n.relative_path,
       CASE WHEN coalesce(f.full_name, f.date_of_birth, f.ssn, f.address, f.email, f.phone, f.id_type, f.id_number) IS NOT NULL THEN 'fields'
            WHEN nullif(regexp_replace(r.t, '^\s+|\s+$', '', 'g'), '') IS NOT NULL THEN 'text'
            ELSE 'none' END AS context_source,
       f.relative_path IS NOT NULL AS has_fields
FROM newest n LEFT JOIN f USING (relative_path) LEFT JOIN r USING (relative_path)
