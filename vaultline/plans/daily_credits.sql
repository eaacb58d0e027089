-- Credits per day and service type for the 15 dates up to the newest usage date.
WITH e AS (SELECT DISTINCT ON (entry_id) *, start_time::DATE AS usage_date FROM metering_intervals),
a AS (SELECT max(usage_date) AS d FROM e)
SELECT usage_date, service_type, sum(credits_used) AS credits FROM e
WHERE usage_date >= (SELECT d FROM a) - INTERVAL 14 DAY
GROUP BY usage_date, service_type
