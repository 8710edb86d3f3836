-- Per surface, means over the period's most recent micro-intent rows.
WITH r AS (
  SELECT * FROM micro_intent
  WHERE day_date BETWEEN (SELECT MAX(occurred_date) - 30 FROM dim_time) AND (SELECT MAX(occurred_date) FROM dim_time)
  ORDER BY day_date DESC, ctr DESC NULLS LAST, surface NULLS LAST, row_id NULLS LAST, position NULLS LAST
  LIMIT 10000
)
SELECT surface, AVG(avg_dwell_ms) AS avg_dwell_ms, AVG(ctr) AS avg_ctr,
       AVG(avg_preview_watch_ms) AS avg_preview_watch_ms, AVG(cvr_click_to_play) AS avg_cvr
FROM r GROUP BY surface
