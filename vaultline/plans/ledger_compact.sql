-- Ledger keyed by file path: newest entry (non-null status preferred on ties), distinct entries.
WITH e AS (
  SELECT file_path, status, processed_at FROM doc_ledger
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY processed_at DESC, status ASC NULLS LAST) = 1
)
SELECT e.file_path, upper(nullif(regexp_replace(e.status, '^\s+|\s+$', '', 'g'), '')) AS status, e.processed_at, c.entries
FROM e JOIN (SELECT file_path, count(*)::BIGINT AS entries FROM (SELECT DISTINCT file_path, status, processed_at FROM doc_ledger) GROUP BY 1) c
USING (file_path)
