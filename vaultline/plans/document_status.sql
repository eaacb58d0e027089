-- The 25 most recently modified files with their ledger status.
WITH newest AS (
  SELECT * FROM doc_uploads
  QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY last_modified DESC, upload_id DESC) = 1
),
top AS (SELECT relative_path, last_modified FROM newest ORDER BY last_modified DESC, relative_path ASC LIMIT 25),
e AS (
  SELECT file_path, status, processed_at FROM doc_ledger
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY processed_at DESC, status ASC NULLS LAST) = 1
)
SELECT t.relative_path, t.last_modified,
       coalesce(upper(nullif(regexp_replace(e.status, '^\s+|\s+$', '', 'g'), '')), 'Not yet processed') AS status,
       e.file_path IS NOT NULL AS in_ledger, e.processed_at
FROM top t LEFT JOIN e ON e.file_path = t.relative_path
