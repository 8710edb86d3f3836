-- Summary of the best slots.
SELECT AVG(avg_ctr) AS avg_ctr, AVG(avg_cvr) AS avg_cvr, SUM(impressions)::BIGINT AS total_impressions,
       COUNT(*)::BIGINT AS slot_count
FROM best_slots
