-- Tile impressions left-joined to browse rows of the same session and user within two minutes.
SELECT t.event_id AS tile_event_id, b.event_id AS browse_event_id, b.surface, t.row_id, t.position
FROM silver_tiles t
LEFT JOIN silver_browses b
  ON b.session_id = t.session_id AND b.user_id = t.user_id
 AND b.occurred_at BETWEEN t.occurred_at - INTERVAL 2 MINUTE AND t.occurred_at + INTERVAL 2 MINUTE
