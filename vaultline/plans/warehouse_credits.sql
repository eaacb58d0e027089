-- Credits per warehouse and day for the 15 dates up to the newest usage date.
WITH e AS (SELECT DISTINCT ON (entry_id) *, start_time::DATE AS usage_date,
                  upper(nullif(regexp_replace(warehouse_name, '^\s+|\s+$', '', 'g'), '')) AS wh
           FROM metering_intervals),
a AS (SELECT max(usage_date) AS d FROM e)
SELECT wh AS warehouse_name, usage_date, sum(credits_used) AS credits FROM e
WHERE wh IS NOT NULL AND usage_date >= (SELECT d FROM a) - INTERVAL 14 DAY
GROUP BY wh, usage_date
