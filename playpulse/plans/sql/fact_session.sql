-- Session fact keyed by expression.
SELECT md5(user_id) AS user_sk, md5(content_id) AS content_sk, md5(device_model) AS device_sk,
       md5(location_id) AS location_sk, md5(strftime(occurred_at, '%Y-%m-%d %H:00:00 +00:00')) AS time_sk,
       event_id, session_id, occurred_at, duration_sec, playhead_sec, avg_bitrate_kbps, rebuffer_count,
       rebuffer_sec, join_time_ms
FROM silver_sessions
