-- One row per session user with the smallest country.
SELECT md5(user_id) AS user_sk, user_id, MIN(country) AS country FROM silver_sessions GROUP BY user_id
