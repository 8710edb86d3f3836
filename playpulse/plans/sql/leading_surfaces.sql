-- Surfaces with the best mean click-through and click-to-play rates.
WITH m AS (SELECT surface, AVG(ctr) AS ctr, AVG(cvr_click_to_play) AS cvr FROM funnel_trend GROUP BY surface)
SELECT * FROM (SELECT 'ctr' AS metric, surface, ctr AS mean_value FROM m
               ORDER BY ctr DESC NULLS LAST, surface NULLS LAST LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'cvr' AS metric, surface, cvr AS mean_value FROM m
               ORDER BY cvr DESC NULLS LAST, surface NULLS LAST LIMIT 1)
