-- Daily mean friction with mean, lowest and highest across days.
WITH d AS (SELECT day_date, AVG(avg_friction_score) AS avg_friction_score FROM recent_friction_rows GROUP BY day_date)
SELECT day_date, avg_friction_score, AVG(avg_friction_score) OVER () AS mean_over_days,
       MIN(avg_friction_score) OVER () AS min_over_days, MAX(avg_friction_score) OVER () AS max_over_days
FROM d
