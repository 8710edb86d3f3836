-- Distinct content ids of sessions, tiles and clicked search results.
SELECT md5(content_id) AS content_sk, content_id FROM (
  SELECT content_id FROM silver_sessions UNION
  SELECT content_id FROM silver_tiles UNION
  SELECT clicked_content_id FROM silver_searches WHERE clicked_content_id IS NOT NULL)
