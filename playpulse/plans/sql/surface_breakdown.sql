-- Per surface friction and conversion, best adjusted conversion first.
WITH s AS (SELECT surface, AVG(avg_friction_score) AS avg_friction_score, AVG(cvr) AS avg_cvr,
                  AVG(cvr_adj_friction) AS avg_cvr_adj, SUM(impressions)::BIGINT AS impressions
           FROM recent_friction_rows GROUP BY surface)
SELECT *, AVG(avg_cvr_adj) OVER () AS across_surfaces_cvr_adj FROM s
ORDER BY avg_cvr_adj DESC NULLS LAST, surface
