-- Commerce fact keyed by expression.
SELECT md5(user_id) AS user_sk, md5(strftime(occurred_at, '%Y-%m-%d %H:00:00 +00:00')) AS time_sk,
       event_id, session_id, occurred_at, flow_step, amount_cents, currency, plan_type, payment_method,
       promo_code, renewal_flag, failure_reason
FROM silver_commerce
