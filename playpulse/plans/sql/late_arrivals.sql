-- Recent engagement and search events and how many landed over 30 minutes late.
WITH r AS (
  SELECT occurred_date, occurred_at, received_at, 'ENGAGEMENT' AS event_type FROM silver_engagements UNION ALL
  SELECT occurred_date, occurred_at, received_at, 'SEARCH' FROM silver_searches
), g AS (
  SELECT occurred_date, event_type, COUNT(*) AS total_events,
         COUNT(*) FILTER (WHERE date_diff('minute', date_trunc('minute', occurred_at), date_trunc('minute', received_at)) > 30) AS late_arrivals
  FROM r WHERE occurred_date >= DATE '2024-04-01' - INTERVAL 7 DAY GROUP BY ALL
)
SELECT occurred_date, event_type, total_events::BIGINT AS total_events, late_arrivals::BIGINT AS late_arrivals,
       ((20000 * late_arrivals + total_events) // (2 * total_events)) / 100.0 AS late_arrival_pct
FROM g ORDER BY occurred_date DESC, event_type
