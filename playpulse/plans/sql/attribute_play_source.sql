-- The play-source rules written as plain existence tests.
SELECT e.event_id,
  CASE
    WHEN json_extract(e.extra, '$.source') = '"tile_click"'::JSON THEN 'home_row'
    WHEN EXISTS (SELECT 1 FROM silver_searches s WHERE s.user_id = e.user_id
                 AND s.clicked_content_id = e.content_id
                 AND s.occurred_at BETWEEN e.occurred_at - INTERVAL 1 MINUTE AND e.occurred_at) THEN 'search'
    WHEN EXISTS (SELECT 1 FROM silver_notifications n WHERE n.user_id = e.user_id AND n.cta_clicked
                 AND n.sent_ts BETWEEN e.occurred_at - INTERVAL 6 HOUR AND e.occurred_at) THEN 'notification'
    WHEN EXISTS (SELECT 1 FROM silver_tiles t WHERE t.user_id = e.user_id AND t.clicked
                 AND t.occurred_at BETWEEN e.occurred_at - INTERVAL 1 MINUTE AND e.occurred_at) THEN 'browse_row'
    ELSE 'unknown'
  END AS play_source
FROM silver_engagements e
