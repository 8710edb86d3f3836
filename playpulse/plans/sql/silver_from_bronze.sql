-- Common table expressions (DuckDB) that rebuild the silver tables from the
-- seven bronze tables, which must be visible under their names. Used as the
-- prefix of a WITH clause; the silver_* names below are the outputs.
bronze_rows AS (
  SELECT data, timezone('UTC', ingested_at::TIMESTAMPTZ) AS ingested_at, src_topic, src_partition, src_offset
  FROM stream_session_raw UNION ALL
  SELECT data, timezone('UTC', ingested_at::TIMESTAMPTZ), src_topic, src_partition, src_offset FROM search_raw UNION ALL
  SELECT data, timezone('UTC', ingested_at::TIMESTAMPTZ), src_topic, src_partition, src_offset FROM browse_raw UNION ALL
  SELECT data, timezone('UTC', ingested_at::TIMESTAMPTZ), src_topic, src_partition, src_offset FROM tile_impr_raw UNION ALL
  SELECT data, timezone('UTC', ingested_at::TIMESTAMPTZ), src_topic, src_partition, src_offset FROM commerce_raw UNION ALL
  SELECT data, timezone('UTC', ingested_at::TIMESTAMPTZ), src_topic, src_partition, src_offset FROM notification_raw UNION ALL
  SELECT data, timezone('UTC', ingested_at::TIMESTAMPTZ), src_topic, src_partition, src_offset FROM engagement_raw
),
stripped AS (
  SELECT *, regexp_replace(data,
    '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
    '', 'g') AS txt
  FROM bronze_rows WHERE data IS NOT NULL
),
valid_rows AS (
  SELECT * FROM stripped WHERE txt <> '' AND json_valid(txt)
),
objects AS (
  SELECT *, txt::JSON AS doc FROM valid_rows WHERE json_type(txt) = 'OBJECT'
),
usable AS (
  SELECT *, regexp_replace(json_extract_string(doc, '$.event_id'),
    '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
    '', 'g') AS event_id
  FROM objects WHERE json_type(doc, '$.event_id') = 'VARCHAR'
),
latest AS (
  SELECT * FROM usable WHERE event_id <> ''
  QUALIFY row_number() OVER (PARTITION BY src_topic, event_id
                             ORDER BY ingested_at DESC, src_partition DESC, src_offset DESC, data DESC) = 1
),
fields AS (
  SELECT src_topic, event_id, ingested_at, doc,
    list_transform(
      ['occurred_at', 'start_ts', 'end_ts', 'sent_ts', 'opened_ts'],
      lambda k: CASE WHEN json_type(doc, '$.' || k) = 'VARCHAR'
                 AND regexp_matches(json_extract_string(doc, '$.' || k),
                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$')
           THEN timezone('UTC', TRY_CAST(
             CASE WHEN length(json_extract_string(doc, '$.' || k)) = 10
                  THEN json_extract_string(doc, '$.' || k) || ' 00:00:00+00:00'
                  WHEN regexp_matches(json_extract_string(doc, '$.' || k), '(Z|[+-][0-9]{2}:[0-9]{2})$')
                  THEN json_extract_string(doc, '$.' || k)
                  ELSE json_extract_string(doc, '$.' || k) || '+00:00' END AS TIMESTAMPTZ)) END
    ) AS times
  FROM latest
),
envelope AS (
  SELECT src_topic, event_id,
    times[1] AS occurred_at, CAST(times[1] AS DATE) AS occurred_date,
    strftime(times[1], '%H:%M:%S.%f') AS occurred_time, hour(times[1])::INTEGER AS occurred_hour,
    ingested_at AS received_at, CAST(ingested_at AS DATE) AS received_date,
    strftime(ingested_at, '%H:%M:%S.%f') AS received_time, hour(ingested_at)::INTEGER AS received_hour,
    trim(json_extract_string(doc, '$.user_id'), E' \t\n\r') AS user_id,
    trim(json_extract_string(doc, '$.household_id'), E' \t\n\r') AS household_id,
    trim(json_extract_string(doc, '$.profile_id'), E' \t\n\r') AS profile_id,
    trim(json_extract_string(doc, '$.session_id'), E' \t\n\r') AS session_id,
    trim(json_extract_string(doc, '$.device_id'), E' \t\n\r') AS device_id,
    trim(json_extract_string(doc, '$.location_id'), E' \t\n\r') AS location_id,
    times, doc
  FROM fields
),
payload AS (
  SELECT *,
    trim(json_extract_string(doc, '$.content_id'), E' \t\n\r') AS content_id,
    upper(nullif(json_extract_string(doc, '$.country'), '')) AS country,
    trim(json_extract_string(doc, '$.experiment_id'), E' \t\n\r') AS experiment_id,
    trim(json_extract_string(doc, '$.variant'), E' \t\n\r') AS variant,
    times[2] AS start_ts, times[3] AS end_ts, times[4] AS sent_ts, times[5] AS opened_ts,
    round(TRY_CAST(trim(json_extract_string(doc, '$.duration_sec')) AS DECIMAL(38, 9)))::BIGINT AS duration_sec,
    round(TRY_CAST(trim(json_extract_string(doc, '$.playhead_sec')) AS DECIMAL(38, 9)))::BIGINT AS playhead_sec,
    round(TRY_CAST(trim(json_extract_string(doc, '$.avg_bitrate_kbps')) AS DECIMAL(38, 9)))::BIGINT AS avg_bitrate_kbps,
    round(TRY_CAST(trim(json_extract_string(doc, '$.rebuffer_count')) AS DECIMAL(38, 9)))::BIGINT AS rebuffer_count,
    round(TRY_CAST(trim(json_extract_string(doc, '$.rebuffer_sec')) AS DECIMAL(38, 9)))::BIGINT AS rebuffer_sec,
    round(TRY_CAST(trim(json_extract_string(doc, '$.join_time_ms')) AS DECIMAL(38, 9)))::BIGINT AS join_time_ms,
    json_extract_string(doc, '$.network_type') AS network_type,
    json_extract_string(doc, '$.device_model') AS device_model,
    json_extract_string(doc, '$.query') AS query,
    round(TRY_CAST(trim(json_extract_string(doc, '$.results_returned')) AS DECIMAL(38, 9)))::BIGINT AS results_returned,
    trim(json_extract_string(doc, '$.clicked_content_id'), E' \t\n\r') AS clicked_content_id,
    round(TRY_CAST(trim(json_extract_string(doc, '$.latency_ms')) AS DECIMAL(38, 9)))::BIGINT AS latency_ms,
    json_extract_string(doc, '$.surface') AS surface,
    json_extract_string(doc, '$.view_type') AS view_type,
    json_extract_string(doc, '$.nav_action') AS nav_action,
    trim(json_extract_string(doc, '$.rail_id'), E' \t\n\r') AS rail_id,
    round(TRY_CAST(trim(json_extract_string(doc, '$.position')) AS DECIMAL(38, 9)))::BIGINT AS position,
    round(TRY_CAST(trim(json_extract_string(doc, '$.impression_value')) AS DECIMAL(38, 9)))::BIGINT AS impression_value,
    trim(json_extract_string(doc, '$.tile_id'), E' \t\n\r') AS tile_id,
    trim(json_extract_string(doc, '$.row_id'), E' \t\n\r') AS row_id,
    round(TRY_CAST(trim(json_extract_string(doc, '$.dwell_ms')) AS DECIMAL(38, 9)))::BIGINT AS dwell_ms,
    round(TRY_CAST(trim(json_extract_string(doc, '$.preview_watch_ms')) AS DECIMAL(38, 9)))::BIGINT AS preview_watch_ms,
    CASE WHEN json_type(doc, '$.clicked') = 'BOOLEAN' THEN json_extract(doc, '$.clicked')::BOOLEAN END AS clicked,
    CASE WHEN json_type(doc, '$.conversion_flag') = 'BOOLEAN' THEN json_extract(doc, '$.conversion_flag')::BOOLEAN END AS conversion_flag,
    round(TRY_CAST(trim(json_extract_string(doc, '$.conversion_latency_sec')) AS DECIMAL(38, 9)))::BIGINT AS conversion_latency_sec,
    json_extract_string(doc, '$.flow_step') AS flow_step,
    round(TRY_CAST(trim(json_extract_string(doc, '$.amount_cents')) AS DECIMAL(38, 9)))::BIGINT AS amount_cents,
    json_extract_string(doc, '$.currency') AS currency,
    json_extract_string(doc, '$.plan_type') AS plan_type,
    json_extract_string(doc, '$.payment_method') AS payment_method,
    json_extract_string(doc, '$.promo_code') AS promo_code,
    CASE WHEN json_type(doc, '$.renewal_flag') = 'BOOLEAN' THEN json_extract(doc, '$.renewal_flag')::BOOLEAN END AS renewal_flag,
    json_extract_string(doc, '$.failure_reason') AS failure_reason,
    trim(json_extract_string(doc, '$.notif_id'), E' \t\n\r') AS notif_id,
    json_extract_string(doc, '$.channel') AS channel,
    trim(json_extract_string(doc, '$.template_id'), E' \t\n\r') AS template_id,
    trim(json_extract_string(doc, '$.campaign_id'), E' \t\n\r') AS campaign_id,
    CASE WHEN json_type(doc, '$.cta_clicked') = 'BOOLEAN' THEN json_extract(doc, '$.cta_clicked')::BOOLEAN END AS cta_clicked,
    trim(json_extract_string(doc, '$.content_targeted_id'), E' \t\n\r') AS content_targeted_id,
    json_extract_string(doc, '$.action') AS action,
    json_extract_string(doc, '$.funnel_stage') AS funnel_stage,
    CASE WHEN json_type(doc, '$.extra') <> 'NULL' THEN json_extract(doc, '$.extra')::VARCHAR END AS extra
  FROM envelope
),
silver_sessions AS (
  SELECT event_id, occurred_at, occurred_date, occurred_time, occurred_hour, received_at, received_date,
         received_time, received_hour, user_id, household_id, profile_id, session_id, device_id, location_id,
         content_id, country, experiment_id, variant, start_ts, end_ts, duration_sec, playhead_sec,
         avg_bitrate_kbps, rebuffer_count, rebuffer_sec, join_time_ms, network_type, device_model
  FROM payload WHERE src_topic = 'behav.stream_session'
),
silver_searches AS (
  SELECT event_id, occurred_at, occurred_date, occurred_time, occurred_hour, received_at, received_date,
         received_time, received_hour, user_id, household_id, profile_id, session_id, device_id, location_id,
         query, results_returned, clicked_content_id, latency_ms
  FROM payload WHERE src_topic = 'behav.search'
),
silver_browses AS (
  SELECT event_id, occurred_at, occurred_date, occurred_time, occurred_hour, received_at, received_date,
         received_time, received_hour, user_id, household_id, profile_id, session_id, device_id, location_id,
         surface, view_type, nav_action, rail_id, position, impression_value
  FROM payload WHERE src_topic = 'behav.browse'
),
silver_tiles AS (
  SELECT event_id, occurred_at, occurred_date, occurred_time, occurred_hour, received_at, received_date,
         received_time, received_hour, user_id, household_id, profile_id, session_id, device_id, location_id,
         content_id, tile_id, row_id, position, dwell_ms, preview_watch_ms, clicked, conversion_flag,
         conversion_latency_sec
  FROM payload WHERE src_topic = 'behav.tile_impression'
),
silver_commerce AS (
  SELECT event_id, occurred_at, occurred_date, occurred_time, occurred_hour, received_at, received_date,
         received_time, received_hour, user_id, household_id, profile_id, session_id, device_id, location_id,
         flow_step, amount_cents, currency, plan_type, payment_method, promo_code, renewal_flag, failure_reason
  FROM payload WHERE src_topic = 'behav.commerce'
),
silver_notifications AS (
  SELECT event_id, occurred_at, occurred_date, occurred_time, occurred_hour, received_at, received_date,
         received_time, received_hour, user_id, household_id, profile_id, session_id, device_id, location_id,
         notif_id, channel, template_id, campaign_id, sent_ts, opened_ts, cta_clicked, content_targeted_id
  FROM payload WHERE src_topic = 'behav.notification'
),
unlabelled_engagements AS (
  SELECT event_id, occurred_at, occurred_date, occurred_time, occurred_hour, received_at, received_date,
         received_time, received_hour, user_id, household_id, profile_id, session_id, device_id, location_id,
         content_id, action, funnel_stage, playhead_sec, extra
  FROM payload WHERE src_topic = 'behav.engagement'
),
silver_engagements AS (
  SELECT e.*,
    CASE
      WHEN json_extract(e.extra, '$.source') = '"tile_click"'::JSON THEN 'home_row'
      WHEN EXISTS (SELECT 1 FROM silver_searches s WHERE s.user_id = e.user_id
                   AND s.clicked_content_id = e.content_id
                   AND s.occurred_at BETWEEN e.occurred_at - INTERVAL 1 MINUTE AND e.occurred_at) THEN 'search'
      WHEN EXISTS (SELECT 1 FROM silver_notifications n WHERE n.user_id = e.user_id AND n.cta_clicked
                   AND n.sent_ts BETWEEN e.occurred_at - INTERVAL 6 HOUR AND e.occurred_at) THEN 'notification'
      WHEN EXISTS (SELECT 1 FROM silver_tiles t WHERE t.user_id = e.user_id AND t.clicked
                   AND t.occurred_at BETWEEN e.occurred_at - INTERVAL 1 MINUTE AND e.occurred_at) THEN 'browse_row'
      ELSE 'unknown'
    END AS play_source
  FROM unlabelled_engagements e
)
