-- Engagement fact keyed by expression.
SELECT md5(user_id) AS user_sk, md5(content_id) AS content_sk,
       md5(strftime(occurred_at, '%Y-%m-%d %H:00:00 +00:00')) AS time_sk,
       event_id, session_id, occurred_at, action, funnel_stage, playhead_sec, play_source
FROM silver_engagements
