SELECT
    'current' AS origin, id AS origin_id, user_id, event_type, source, event_time, event_data,
    session_id, device_info, ip_address, processed_time, topic, partition_no, offset_no
FROM stored_events
UNION ALL
SELECT
    'legacy', id, user_id, event_type, source, event_time, event_data,
    session_id, device_info, ip_address, coalesce(created_at, event_time), NULL, NULL, NULL
FROM legacy_events l
WHERE NOT EXISTS (
    SELECT 1 FROM stored_events s
    WHERE s.user_id = l.user_id AND s.event_type = l.event_type AND s.source = l.source
        AND s.event_time = l.event_time AND s.session_id IS NOT DISTINCT FROM l.session_id
)
