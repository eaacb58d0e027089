-- Raw risk tier values outside LOW, MEDIUM, HIGH (after trim and upper case), with row counts.
SELECT risk_tier, count(*)::BIGINT AS row_count FROM bank_customers
WHERE risk_tier IS NOT NULL
  AND coalesce(upper(nullif(regexp_replace(risk_tier, '^\s+|\s+$', '', 'g'), '')) NOT IN ('LOW','MEDIUM','HIGH'), true)
GROUP BY risk_tier
