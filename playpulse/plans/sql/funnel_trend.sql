-- Discovery funnel rows of the last 31 dates, newest hour first.
SELECT * FROM discovery_funnel
WHERE hr IS NOT NULL AND CAST(hr AS DATE) BETWEEN (SELECT MAX(occurred_date) - 30 FROM dim_time)
                                              AND (SELECT MAX(occurred_date) FROM dim_time)
ORDER BY hr DESC, surface NULLS LAST, row_id NULLS LAST, position NULLS LAST
LIMIT 20000
