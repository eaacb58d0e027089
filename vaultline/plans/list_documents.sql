-- Stage listing: newest modification time and size per path, distinct uploads.
WITH newest AS (
  SELECT * FROM doc_uploads
  QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY last_modified DESC, upload_id DESC) = 1
)
SELECT n.relative_path, n.last_modified, n.size_bytes, v.versions
FROM newest n JOIN (SELECT relative_path, count(DISTINCT upload_id)::BIGINT AS versions FROM doc_uploads GROUP BY 1) v
USING (relative_path)
