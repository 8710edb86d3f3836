-- Each tile numbered within (user, content) by time, NULL times last, ties by event id.
SELECT event_id, user_id, content_id, occurred_at, occurred_date, occurred_hour,
       ROW_NUMBER() OVER (PARTITION BY user_id, content_id ORDER BY occurred_at ASC NULLS LAST, event_id)::BIGINT AS exposure_seq
FROM silver_tiles
