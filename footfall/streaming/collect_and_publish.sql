WITH
-- include: operators/decoded_requests.sql
SELECT
    request_id,
    event_pos,
    -- include: functions/standard_topic.sql
    AS topic,
    upper(event_type) IN ('PURCHASE', 'CHECKOUT', 'LOGIN_FAILURE') AS critical,
    user_id, event_type, source,
    coalesce(sent_time, received_at) AS event_time,
    event_data, session_id, device_info,
    coalesce(
        ip_address,
        CASE WHEN forwarded_for <> '' THEN
            regexp_replace(split_part(forwarded_for, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        END,
        remote_addr
    ) AS ip_address
FROM decoded
WHERE acceptable
