-- Top 50 slots by quality rank, labelled.
WITH t AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY quality_rank NULLS LAST, surface NULLS LAST, row_id NULLS LAST,
                                        position NULLS LAST) AS pos
  FROM slot_quality
)
SELECT surface, row_id, position, ctr, cvr, avg_dwell_ms, avg_preview_ms, slot_quality_score, quality_rank,
       surface || ' - Row ' || row_id || ' / Pos ' || CAST(position AS VARCHAR) AS slot,
       pos <= 20 AS in_top_20, pos <= 10 AS in_top_10
FROM t WHERE pos <= 50
