-- Total credits from the newest usage date minus 7 days through the newest date.
WITH e AS (SELECT DISTINCT ON (entry_id) *, start_time::DATE AS usage_date FROM metering_intervals),
a AS (SELECT max(usage_date) AS d FROM e)
SELECT ((SELECT d FROM a) - INTERVAL 7 DAY)::DATE AS from_date, (SELECT d FROM a) AS to_date,
       coalesce(sum(credits_used), 0.0) AS credits
FROM e WHERE usage_date BETWEEN (SELECT d FROM a) - INTERVAL 7 DAY AND (SELECT d FROM a)
