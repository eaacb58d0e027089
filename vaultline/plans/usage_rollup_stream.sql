-- On-time credits and entries per day, warehouse and service (rows arriving > 3 h after their interval are excluded).
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM metering_intervals)
SELECT start_time::DATE AS usage_date,
       upper(nullif(regexp_replace(warehouse_name, '^\s+|\s+$', '', 'g'), '')) AS warehouse_name,
       service_type, sum(credits_used) AS credits, count(*)::BIGINT AS entries
FROM e WHERE arrived_at <= end_time + INTERVAL 3 HOUR
GROUP BY ALL
