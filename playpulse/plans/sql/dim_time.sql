-- Every UTC hour with an event (not browses), with calendar parts.
WITH h AS (
  SELECT DISTINCT date_trunc('hour', occurred_at) AS occurred_hour FROM (
    SELECT occurred_at FROM silver_sessions UNION ALL SELECT occurred_at FROM silver_engagements UNION ALL
    SELECT occurred_at FROM silver_tiles UNION ALL SELECT occurred_at FROM silver_searches UNION ALL
    SELECT occurred_at FROM silver_notifications UNION ALL SELECT occurred_at FROM silver_commerce)
)
SELECT md5(strftime(occurred_hour, '%Y-%m-%d %H:00:00 +00:00')) AS time_sk, occurred_hour,
       CAST(occurred_hour AS DATE) AS occurred_date, year(occurred_hour)::INTEGER AS year,
       month(occurred_hour)::INTEGER AS month, day(occurred_hour)::INTEGER AS day,
       isodow(occurred_hour)::INTEGER AS dow_iso, strftime(occurred_hour, '%a') AS dow_short,
       hour(occurred_hour)::INTEGER AS hour
FROM h
