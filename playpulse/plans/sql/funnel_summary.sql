-- Headline figures of the period's funnel rows.
SELECT AVG(ctr) AS avg_ctr, AVG(cvr_click_to_play) AS avg_cvr, SUM(impressions)::BIGINT AS total_impressions,
       SUM(clicks)::BIGINT AS total_clicks, SUM(conversions)::BIGINT AS total_conversions,
       MEDIAN(median_time_to_play_sec)::DOUBLE AS median_time_to_play_sec
FROM funnel_trend
