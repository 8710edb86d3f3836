-- Countries offered by the dashboard filter.
SELECT DISTINCT COALESCE(country, 'unknown') AS country FROM dim_user ORDER BY country
