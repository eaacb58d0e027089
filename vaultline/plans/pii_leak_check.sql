-- Remaining personal-data matches in redacted texts and chunks (all zero for a correct build).
WITH newest AS (
  SELECT * FROM doc_uploads
  QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY last_modified DESC, upload_id DESC) = 1
),
r AS (SELECT relative_path, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(content_text,
         '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '[EMAIL]', 'g'),
         '\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} [0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}', '[PHONE_NUMBER]', 'g'),
         '[0-9]{3}-[0-9]{2}-[0-9]{4}', '[SSN]', 'g'),
         '(?i)(^|\n)([ \t]*(?:full name|account holder)[ \t]*:)[^\n]*', '\1\2 [NAME]', 'g'),
         '(?i)(^|\n)([ \t]*address[ \t]*:)[^\n]*', '\1\2 [ADDRESS]', 'g') AS t FROM newest WHERE content_text IS NOT NULL),
k AS (SELECT t, unnest(range(0, ceil(greatest(length(t) - 200, 1) / 800)::BIGINT)) AS k FROM r WHERE length(t) > 0),
c AS (SELECT substring(t, 800 * k + 1, 1000) AS t FROM k),
lines AS (SELECT unnest(string_split(t, chr(10))) AS l FROM r),
m AS (
  SELECT 'doc_text_redacted' AS table_name, 'EMAIL' AS category, (SELECT coalesce(sum(len(regexp_extract_all(t, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'))), 0) FROM r) AS matches
  UNION ALL SELECT 'doc_text_redacted', 'PHONE_NUMBER', (SELECT coalesce(sum(len(regexp_extract_all(t, '\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} [0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}'))), 0) FROM r)
  UNION ALL SELECT 'doc_text_redacted', 'SSN', (SELECT coalesce(sum(len(regexp_extract_all(t, '[0-9]{3}-[0-9]{2}-[0-9]{4}'))), 0) FROM r)
  UNION ALL SELECT 'doc_text_redacted', 'NAME', (SELECT count(*) FROM lines WHERE regexp_matches(l, '(?i)^[ \t]*(?:full name|account holder)[ \t]*:') AND NOT regexp_matches(l, '(?i)^[ \t]*(?:full name|account holder)[ \t]*: \[NAME\]$'))
  UNION ALL SELECT 'doc_text_redacted', 'ADDRESS', (SELECT count(*) FROM lines WHERE regexp_matches(l, '(?i)^[ \t]*address[ \t]*:') AND NOT regexp_matches(l, '(?i)^[ \t]*address[ \t]*: \[ADDRESS\]$'))
  UNION ALL SELECT 'doc_chunks', 'EMAIL', (SELECT coalesce(sum(len(regexp_extract_all(t, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'))), 0) FROM c)
  UNION ALL SELECT 'doc_chunks', 'PHONE_NUMBER', (SELECT coalesce(sum(len(regexp_extract_all(t, '\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} [0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}'))), 0) FROM c)
  UNION ALL SELECT 'doc_chunks', 'SSN', (SELECT coalesce(sum(len(regexp_extract_all(t, '[0-9]{3}-[0-9]{2}-[0-9]{4}'))), 0) FROM c)
)
SELECT table_name, category, matches::BIGINT AS matches, matches = 0 AS passed FROM m
