-- Mean score and rates of the scorecard's slots.
SELECT AVG(slot_quality_score) AS avg_score, AVG(ctr) AS avg_ctr, AVG(cvr) AS avg_cvr FROM slot_scorecard
