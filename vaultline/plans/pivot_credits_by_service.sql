-- Date by service type credit matrix for the 14-day window, zero-filled.
WITH e AS (SELECT DISTINCT ON (entry_id) *, start_time::DATE AS usage_date FROM metering_intervals),
a AS (SELECT max(usage_date) AS d FROM e)
SELECT usage_date,
       coalesce(sum(credits_used) FILTER (WHERE service_type = 'WAREHOUSE_METERING'), 0.0) AS WAREHOUSE_METERING,
       coalesce(sum(credits_used) FILTER (WHERE service_type = 'AI_SERVICES'), 0.0) AS AI_SERVICES,
       coalesce(sum(credits_used) FILTER (WHERE service_type = 'SEARCH_SERVING'), 0.0) AS SEARCH_SERVING,
       coalesce(sum(credits_used) FILTER (WHERE service_type = 'SERVERLESS_TASK'), 0.0) AS SERVERLESS_TASK,
       coalesce(sum(credits_used) FILTER (WHERE service_type = 'CLOUD_SERVICES'), 0.0) AS CLOUD_SERVICES
FROM e WHERE usage_date >= (SELECT d FROM a) - INTERVAL 14 DAY
GROUP BY usage_date
