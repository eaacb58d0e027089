-- ANALYTICS_WH credits over the 14-day window.
WITH e AS (SELECT DISTINCT ON (entry_id) *, start_time::DATE AS usage_date,
                  upper(nullif(regexp_replace(warehouse_name, '^\s+|\s+$', '', 'g'), '')) AS wh
           FROM metering_intervals),
a AS (SELECT max(usage_date) AS d FROM e)
SELECT 'ANALYTICS_WH' AS warehouse_name, coalesce(sum(credits_used), 0.0) AS credits
FROM e WHERE wh = 'ANALYTICS_WH' AND usage_date >= (SELECT d FROM a) - INTERVAL 14 DAY
