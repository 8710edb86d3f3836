-- Distinct device models.
SELECT DISTINCT md5(device_model) AS device_sk, device_model FROM silver_sessions WHERE device_model IS NOT NULL
