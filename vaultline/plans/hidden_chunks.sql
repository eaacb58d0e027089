-- Investigator top 10 chunks per question that the support role may not see.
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
k AS (SELECT relative_path, t, unnest(range(0, ceil(greatest(length(t) - 200, 1) / 800)::BIGINT)) AS k
      FROM r WHERE length(t) > 0),
typed AS (SELECT *, CASE split_part(relative_path, '/', 1) WHEN 'kyc' THEN 'KYC_FORM' WHEN 'policy' THEN 'POLICY'
                        WHEN 'statements' THEN 'STATEMENT' END AS doc_type FROM k),
chunks AS (
SELECT relative_path || '#' || k AS chunk_id, relative_path, k::INTEGER AS chunk_index, doc_type,
       CASE WHEN doc_type = 'POLICY' THEN ['COMPLIANCE_INVESTIGATOR_ROLE', 'PLATFORM_ADMIN_ROLE', 'SUPPORT_AGENT_ROLE']
            ELSE ['COMPLIANCE_INVESTIGATOR_ROLE', 'PLATFORM_ADMIN_ROLE'] END AS allowed_roles,
       substring(t, 800 * k + 1, 1000) AS chunk_text
FROM typed
),
toks AS (SELECT chunk_id, doc_type, allowed_roles, list_filter(regexp_split_to_array(lower(chunk_text), '[^\p{L}\p{Nd}]+'), lambda x: x <> '') AS t FROM chunks),
postings AS (
  SELECT term, chunk_id, count(*)::INTEGER AS tf, any_value(len(t))::INTEGER AS chunk_tokens,
         any_value(doc_type) AS doc_type, any_value(allowed_roles) AS allowed_roles
  FROM (SELECT chunk_id, doc_type, allowed_roles, t, unnest(t) AS term FROM toks) GROUP BY term, chunk_id
),
vis AS (SELECT chunk_id, len(t) AS dl FROM toks WHERE list_contains(allowed_roles, 'COMPLIANCE_INVESTIGATOR_ROLE')),
stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM vis),
q AS (SELECT DISTINCT question FROM agent_evals),
qt AS (SELECT DISTINCT question, unnest(list_filter(regexp_split_to_array(lower(question), '[^\p{L}\p{Nd}]+'), lambda x: x <> '')) AS term FROM q),
vp AS (SELECT p.* FROM postings p WHERE list_contains(p.allowed_roles, 'COMPLIANCE_INVESTIGATOR_ROLE')),
df AS (SELECT term, count(*) AS df FROM vp GROUP BY term),
sc AS (
  SELECT qt.question, vp.chunk_id,
         round(sum(ln(1 + ((SELECT n FROM stats) - df.df + 0.5) / (df.df + 0.5))
                   * vp.tf * 2.2 / (vp.tf + 1.2 * (1 - 0.75 + 0.75 * vp.chunk_tokens / (SELECT avgdl FROM stats)))), 10) AS score
  FROM qt JOIN vp ON qt.term = vp.term JOIN df ON df.term = vp.term
  GROUP BY qt.question, vp.chunk_id
),
ranked AS (
  SELECT question, row_number() OVER (PARTITION BY question ORDER BY score DESC, chunk_id ASC) AS rnk, chunk_id, score
  FROM sc WHERE score > 0
)
SELECT r.question, r.chunk_id, r.rnk::INTEGER AS investigator_rank, c.doc_type
FROM ranked r JOIN chunks c USING (chunk_id)
WHERE r.rnk <= 10 AND NOT list_contains(c.allowed_roles, 'SUPPORT_AGENT_ROLE')
