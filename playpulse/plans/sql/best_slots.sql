-- The 30 best slots of the period by mean click-to-play rate.
WITH g AS (
  SELECT surface, row_id, position, AVG(ctr) AS avg_ctr, AVG(cvr_click_to_play) AS avg_cvr,
         SUM(impressions)::BIGINT AS impressions
  FROM discovery_funnel
  WHERE CAST(hr AS DATE) BETWEEN (SELECT MAX(occurred_date) - 30 FROM dim_time) AND (SELECT MAX(occurred_date) FROM dim_time)
  GROUP BY ALL HAVING SUM(impressions) > 50
)
SELECT *, surface || ' - ' || row_id || '/' || CAST(position AS VARCHAR) AS slot FROM g
ORDER BY avg_cvr DESC NULLS LAST, avg_ctr DESC NULLS LAST, surface NULLS LAST, row_id NULLS LAST, position NULLS LAST
LIMIT 30
