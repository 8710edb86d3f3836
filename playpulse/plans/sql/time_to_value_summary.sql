-- Time-to-value summary of the period.
SELECT COUNT(*)::BIGINT AS days, SUM(touched_users)::BIGINT AS touched_users,
       SUM(users_with_play)::BIGINT AS users_with_play,
       AVG(same_day_touch_to_play_rate) AS avg_touch_to_play_rate, AVG(avg_minutes_to_value) AS avg_minutes_to_value
FROM time_to_value
WHERE day_date BETWEEN (SELECT MAX(occurred_date) - 30 FROM dim_time) AND (SELECT MAX(occurred_date) FROM dim_time)
