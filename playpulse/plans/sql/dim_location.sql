-- Locations with their smallest country.
SELECT md5(location_id) AS location_sk, location_id, MIN(country) AS country
FROM silver_sessions WHERE location_id IS NOT NULL GROUP BY location_id
