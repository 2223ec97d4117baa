WITH
-- include: operators/decoded_records.sql
SELECT *
FROM (
    SELECT
        topic, partition_no, offset_no,
        unnest(['userId', 'eventType', 'source', 'sessionId', 'deviceInfo', 'ipAddress']) AS field,
        length(unnest([user_id, event_type, source, session_id, device_info, ip_address]))::INTEGER
            AS actual_length,
        unnest([100, 50, 50, 100, 255, 50]) AS max_length
    FROM decoded
    WHERE well_formed
)
WHERE actual_length > max_length
