-- Summary of exposure decay over all time.
SELECT AVG(conv_rate) AS avg_conv_rate, MAX(exposure_seq)::BIGINT AS max_exposure_seq,
       SUM(impressions)::BIGINT AS total_impressions, SUM(conversions)::BIGINT AS total_conversions
FROM exposure_decay
