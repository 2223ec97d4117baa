WITH
-- include: operators/decoded_records.sql
SELECT
    topic, partition_no, offset_no, user_id, event_type, source,
    coalesce(sent_time, logged_at) AS event_time,
    event_time::DATE AS event_date,
    event_data, session_id, device_info, ip_address
FROM decoded
WHERE acceptable
