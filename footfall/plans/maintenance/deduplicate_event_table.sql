SELECT
    id, user_id, event_type, event_time, processed_time, topic, partition_no, offset_no,
    count(*) OVER copies - 1 AS copies_removed
FROM stored_events
WINDOW copies AS (
    PARTITION BY
        topic, partition_no, offset_no, user_id, event_type, source, event_time, event_data,
        session_id, device_info, ip_address,
        CASE WHEN topic IS NULL OR partition_no IS NULL OR offset_no IS NULL THEN id END
)
QUALIFY row_number() OVER (copies ORDER BY processed_time, id) = 1
