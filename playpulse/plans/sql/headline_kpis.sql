-- Sessions and plays in the last 31 dates and the 31 before, mean slot quality.
WITH m AS (SELECT MAX(occurred_date) AS m FROM dim_time),
p AS (SELECT (m - 30)::DATE AS s, m AS e, (m - 61)::DATE AS ps, (m - 31)::DATE AS pe FROM m),
a AS (
  SELECT COUNT(*) FILTER (WHERE CAST(hour_bucket AS DATE) BETWEEN s AND e) AS sessions,
         COUNT(*) FILTER (WHERE CAST(hour_bucket AS DATE) BETWEEN ps AND pe) AS prev_sessions
  FROM wide_session, p),
b AS (
  SELECT COUNT(*) FILTER (WHERE CAST(occurred_at AS DATE) BETWEEN s AND e) AS plays,
         COUNT(*) FILTER (WHERE CAST(occurred_at AS DATE) BETWEEN ps AND pe) AS prev_plays
  FROM wide_engagement, p WHERE action = 'play' OR funnel_stage = 'conversion')
SELECT sessions::BIGINT AS sessions, plays::BIGINT AS plays, prev_sessions::BIGINT AS prev_sessions,
       prev_plays::BIGINT AS prev_plays,
       CASE WHEN prev_sessions = 0 THEN NULL ELSE 100.0 * (sessions - prev_sessions) / prev_sessions END AS sessions_change_pct,
       CASE WHEN prev_plays = 0 THEN NULL ELSE 100.0 * (plays - prev_plays) / prev_plays END AS plays_change_pct,
       (SELECT AVG(slot_quality_score) FROM slot_quality) AS avg_slot_quality, 30 AS period_days
FROM a, b
