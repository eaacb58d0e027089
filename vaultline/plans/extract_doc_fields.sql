-- The eight labelled identity fields of the newest text of each identity form.
WITH newest AS (
  SELECT * FROM doc_uploads
  QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY last_modified DESC, upload_id DESC) = 1
)
SELECT relative_path,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*Full name[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS full_name,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*Date of birth[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS date_of_birth,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*SSN[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS ssn,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*Address[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS address,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*Email[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS email,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*Phone[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS phone,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*ID type[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS id_type,
       nullif(regexp_replace(regexp_extract(content_text, '(?i)(?:^|\n)[ \t]*ID number[ \t]*:([^\n]*)', 1), '^\s+|\s+$', '', 'g'), '') AS id_number
FROM newest WHERE relative_path LIKE 'kyc/%' AND content_text IS NOT NULL
