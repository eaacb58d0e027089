-- Groups of customers who can be reached from each other over shared phones or e-mail addresses.
WITH RECURSIVE contacts AS (
  SELECT DISTINCT customer_id, unnest([
    CASE WHEN length(d) >= 10 THEN 'p' || CASE WHEN length(d) = 11 AND d[1] = '1' THEN d[2:] ELSE d END END,
    'e' || lower(nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), ''))]) AS contact
  FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM bank_customers)
), links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
  FROM contacts a JOIN contacts b ON a.contact = b.contact AND a.customer_id <> b.customer_id
), reached AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS customer_id, min(least(a, b)) AS group_id, count(DISTINCT b) AS group_size FROM reached GROUP BY a
