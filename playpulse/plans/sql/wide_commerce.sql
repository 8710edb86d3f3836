-- commerce fact with the user's country and hour.
SELECT f.*, u.country, t.occurred_hour AS hour_bucket
FROM fact_commerce f
LEFT JOIN dim_user u ON u.user_sk = f.user_sk
LEFT JOIN dim_time t ON t.time_sk = f.time_sk
