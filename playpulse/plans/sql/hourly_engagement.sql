-- Engagement events, distinct users and sessions per hour, action and play source.
SELECT occurred_date, occurred_hour, action, play_source, COUNT(*)::BIGINT AS event_count,
       COUNT(DISTINCT user_id)::BIGINT AS unique_users, COUNT(DISTINCT session_id)::BIGINT AS unique_sessions
FROM silver_engagements GROUP BY ALL
