-- Sessions with a measured join time and the three friction inputs.
SELECT event_id, user_id, content_id, occurred_at, occurred_date, occurred_hour, join_time_ms, rebuffer_sec, rebuffer_count
FROM silver_sessions WHERE join_time_ms IS NOT NULL
