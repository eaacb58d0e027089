-- For every policy sentence, each unbroken run of versions that contain it.
WITH versions AS (
  SELECT *, row_number() OVER w AS version, lead(last_modified) OVER w AS replaced_at
  FROM (SELECT relative_path, last_modified, content_text FROM doc_uploads WHERE relative_path LIKE 'policy/%'
        QUALIFY row_number() OVER (PARTITION BY relative_path, last_modified ORDER BY upload_id DESC) = 1)
  WINDOW w AS (PARTITION BY relative_path ORDER BY last_modified)
), redacted AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(content_text,
         '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '[EMAIL]', 'g'),
         '\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} [0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}', '[PHONE_NUMBER]', 'g'),
         '[0-9]{3}-[0-9]{2}-[0-9]{4}', '[SSN]', 'g'),
         '(?i)(^|\n)([ \t]*(?:full name|account holder)[ \t]*:)[^\n]*', '\1\2 [NAME]', 'g'),
         '(?i)(^|\n)([ \t]*address[ \t]*:)[^\n]*', '\1\2 [ADDRESS]', 'g') AS t FROM versions
), held AS (
  SELECT DISTINCT relative_path, version, last_modified, replaced_at, trim(regexp_replace(s, '\s+', ' ', 'g')) AS sentence
  FROM (SELECT *, unnest(string_split_regex(regexp_replace(t, '([.!?])(\s)', '\1' || chr(10) || '\2', 'g'), '[\n\r]')) AS s
        FROM redacted)
), runs AS (
  SELECT *, version - row_number() OVER (PARTITION BY relative_path, sentence ORDER BY version) AS run
  FROM held WHERE sentence <> ''
)
SELECT relative_path, sentence, min(last_modified) AS valid_from,
       arg_max(struct_pack(r := replaced_at), version).r AS valid_to
FROM runs GROUP BY relative_path, sentence, run
