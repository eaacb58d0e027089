-- First date each warehouse's month-to-date credits reach 50/75/90/100 % of a 100-credit quota.
WITH e AS (
  SELECT DISTINCT ON (entry_id) *, upper(nullif(regexp_replace(warehouse_name, '^\s+|\s+$', '', 'g'), '')) AS wh
  FROM metering_intervals
), d AS (
  SELECT wh, start_time::DATE AS usage_date, sum(credits_used) AS c FROM e
  WHERE arrived_at <= end_time + INTERVAL 3 HOUR AND wh IS NOT NULL GROUP BY ALL
), m AS (
  SELECT wh, usage_date, date_trunc('month', usage_date)::DATE AS month_start,
         sum(c) OVER (PARTITION BY wh, date_trunc('month', usage_date) ORDER BY usage_date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mtd
  FROM d
), t AS (
  SELECT m.*, tier FROM m, (VALUES (50), (75), (90), (100)) v(tier) WHERE mtd >= tier / 100.0 * 100.0
)
SELECT wh AS warehouse_name, month_start, tier::INTEGER AS tier, min(usage_date) AS crossed_on,
       arg_min(mtd, usage_date) AS month_to_date
FROM t GROUP BY wh, month_start, tier
