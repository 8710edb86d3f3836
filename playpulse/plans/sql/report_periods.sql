-- Date range and prior range of each period preset.
WITH b AS (SELECT max_date AS m FROM date_bounds), r AS (
  SELECT 'last_7_days' AS preset, (m - INTERVAL 7 DAY)::DATE AS start_date, m AS end_date FROM b UNION ALL
  SELECT 'last_30_days', (m - INTERVAL 30 DAY)::DATE, m FROM b UNION ALL
  SELECT 'last_90_days', (m - INTERVAL 90 DAY)::DATE, m FROM b UNION ALL
  SELECT 'this_month', date_trunc('month', m)::DATE, m FROM b UNION ALL
  SELECT 'last_month', (date_trunc('month', m) - INTERVAL 1 MONTH)::DATE, (date_trunc('month', m) - INTERVAL 1 DAY)::DATE FROM b
)
SELECT preset, start_date, end_date,
       (start_date - CAST(end_date - start_date AS INTEGER) - 1)::DATE AS prior_start, (start_date - 1)::DATE AS prior_end,
       (end_date - start_date)::INTEGER AS period_days
FROM r
