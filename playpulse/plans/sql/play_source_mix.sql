-- Daily share of plays by attributed source.
WITH g AS (
  SELECT CAST(occurred_at AS DATE) AS day, COALESCE(play_source, 'unknown') AS play_source, COUNT(*) AS plays
  FROM silver_engagements WHERE action = 'play' OR funnel_stage = 'conversion' GROUP BY ALL
)
SELECT day, play_source, plays::BIGINT AS plays,
       ((20000 * plays + SUM(plays) OVER (PARTITION BY day)) // (2 * SUM(plays) OVER (PARTITION BY day))) / 100.0 AS pct_share
FROM g ORDER BY day NULLS LAST, pct_share DESC
