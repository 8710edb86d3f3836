-- First and last event date; the 30 days up to 2024-04-01 when there is none.
SELECT COALESCE(MIN(occurred_date), DATE '2024-04-01' - INTERVAL 30 DAY)::DATE AS min_date,
       COALESCE(MAX(occurred_date), DATE '2024-04-01')::DATE AS max_date
FROM dim_time
