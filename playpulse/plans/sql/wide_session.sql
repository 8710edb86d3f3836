-- Session fact with the user's country, device model, location and hour.
SELECT f.*, u.country, d.device_model, l.location_id, t.occurred_hour AS hour_bucket
FROM fact_session f
LEFT JOIN dim_user u ON u.user_sk = f.user_sk
LEFT JOIN dim_device d ON d.device_sk = f.device_sk
LEFT JOIN dim_location l ON l.location_sk = f.location_sk
LEFT JOIN dim_time t ON t.time_sk = f.time_sk
