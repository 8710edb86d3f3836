-- Daily notification funnel, each notification matched to its first play within 24 h.
WITH p AS (
  SELECT n.event_id, n.occurred_at, n.opened_ts, n.cta_clicked,
         (SELECT MIN(e.occurred_at) FROM silver_engagements e
           WHERE e.action = 'play' AND e.user_id = n.user_id
             AND e.occurred_at BETWEEN n.occurred_at AND n.occurred_at + INTERVAL 24 HOUR) AS play_at
  FROM silver_notifications n
), g AS (
  SELECT CAST(occurred_at AS DATE) AS sent_date, COUNT(*) AS notif_sent, COUNT(opened_ts) AS notif_opened,
         SUM(CASE WHEN cta_clicked THEN 1 ELSE 0 END) AS notif_cta_clicked, COUNT(play_at) AS plays_within_24h,
         MEDIAN(date_diff('minute', date_trunc('minute', occurred_at), date_trunc('minute', play_at))) AS median_minutes_to_play
  FROM p GROUP BY 1
)
SELECT sent_date, notif_sent::BIGINT AS notif_sent, notif_opened::BIGINT AS notif_opened,
       notif_cta_clicked::BIGINT AS notif_cta_clicked, plays_within_24h::BIGINT AS plays_within_24h,
       median_minutes_to_play::DOUBLE AS median_minutes_to_play,
       ((20000 * notif_opened + notif_sent) // (2 * notif_sent)) / 10000.0 AS open_rate,
       ((20000 * notif_cta_clicked + notif_sent) // (2 * notif_sent)) / 10000.0 AS cta_rate,
       ((20000 * plays_within_24h + notif_sent) // (2 * notif_sent)) / 10000.0 AS play_rate_from_sent,
       CASE WHEN notif_cta_clicked = 0 THEN NULL
            ELSE ((20000 * plays_within_24h + notif_cta_clicked) // (2 * notif_cta_clicked)) / 10000.0 END AS play_rate_from_cta
FROM g ORDER BY sent_date NULLS LAST
