-- Entries per usage date and service, those arriving more than 3 hours after their interval, and their credits.
WITH e AS (SELECT DISTINCT ON (entry_id) *, arrived_at > end_time + INTERVAL 3 HOUR AS late FROM metering_intervals)
SELECT start_time::DATE AS usage_date, service_type, count(*)::BIGINT AS entries,
       count(*) FILTER (WHERE late)::BIGINT AS late_entries,
       sum(CASE WHEN late THEN credits_used ELSE 0.0 END) AS late_credits
FROM e GROUP BY ALL
