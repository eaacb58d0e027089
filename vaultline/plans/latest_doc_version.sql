-- Newest version of every uploaded path.
WITH newest AS (
  SELECT * FROM doc_uploads
  QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY last_modified DESC, upload_id DESC) = 1
)
SELECT relative_path, upload_id, last_modified, size_bytes, content_text, uploaded_by FROM newest
