-- Total credits of the newest usage date present.
WITH e AS (SELECT DISTINCT ON (entry_id) *, start_time::DATE AS usage_date FROM metering_intervals),
a AS (SELECT max(usage_date) AS d FROM e)
SELECT (SELECT d FROM a) AS usage_date, coalesce(sum(credits_used), 0.0) AS credits
FROM e WHERE usage_date = (SELECT d FROM a)
