-- Overlapping 1000-character chunks (step 800) of redacted newest texts, with type and roles.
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
                        WHEN 'statements' THEN 'STATEMENT' END AS doc_type FROM k)
SELECT relative_path || '#' || k AS chunk_id, relative_path, k::INTEGER AS chunk_index, doc_type,
       CASE WHEN doc_type = 'POLICY' THEN ['COMPLIANCE_INVESTIGATOR_ROLE', 'PLATFORM_ADMIN_ROLE', 'SUPPORT_AGENT_ROLE']
            ELSE ['COMPLIANCE_INVESTIGATOR_ROLE', 'PLATFORM_ADMIN_ROLE'] END AS allowed_roles,
       substring(t, 800 * k + 1, 1000) AS chunk_text
FROM typed
