-- Month-to-date credits per warehouse and day against a 100-credit quota, with the tier reached.
WITH e AS (SELECT DISTINCT ON (entry_id) *, start_time::DATE AS usage_date,
                  upper(nullif(regexp_replace(warehouse_name, '^\s+|\s+$', '', 'g'), '')) AS wh
           FROM metering_intervals),
d AS (SELECT wh AS warehouse_name, usage_date, sum(credits_used) AS daily_credits
      FROM e WHERE wh IS NOT NULL GROUP BY wh, usage_date),
m AS (SELECT *, sum(daily_credits) OVER (PARTITION BY warehouse_name, date_trunc('month', usage_date)
                                         ORDER BY usage_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date
      FROM d)
SELECT warehouse_name, usage_date, daily_credits, month_to_date, 100.0 * month_to_date / 100.0 AS pct_of_quota,
       (CASE WHEN 100.0 * month_to_date / 100.0 >= 100 THEN 100 WHEN 100.0 * month_to_date / 100.0 >= 90 THEN 90
             WHEN 100.0 * month_to_date / 100.0 >= 75 THEN 75 WHEN 100.0 * month_to_date / 100.0 >= 50 THEN 50 END)::INTEGER AS tier_reached
FROM m
