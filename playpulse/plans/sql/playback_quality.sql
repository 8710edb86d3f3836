-- Daily playback quality per device model and network type.
WITH g AS (
  SELECT CAST(occurred_at AS DATE) AS day, COALESCE(device_model, 'unknown') AS device_model,
         COALESCE(network_type, 'unknown') AS network_type, COUNT(*) AS sessions,
         MEDIAN(join_time_ms)::DOUBLE AS median_join_time_ms, AVG(rebuffer_sec) AS avg_rebuffer_sec,
         COUNT(*) FILTER (WHERE rebuffer_count > 0) AS rebuffered
  FROM silver_sessions GROUP BY ALL
)
SELECT day, device_model, network_type, sessions::BIGINT AS sessions, median_join_time_ms, avg_rebuffer_sec,
       ((20000 * rebuffered + sessions) // (2 * sessions)) / 10000.0 AS rebuffer_share
FROM g
