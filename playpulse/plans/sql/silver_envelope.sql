-- Shared silver columns of every topic, one row per (topic, event id).
SELECT src_topic, event_id, occurred_at, occurred_date, occurred_time, occurred_hour, received_at, received_date,
       received_time, received_hour, user_id, household_id, profile_id, session_id, device_id, location_id
FROM payload
