SELECT
    user_id,
    event_type,
    row_number() OVER (
        PARTITION BY user_id, event_type ORDER BY event_time DESC, id DESC
    )::INTEGER AS row_pos,
    id, source, event_time, session_id, device_info, ip_address
FROM stored_events
QUALIFY row_pos <= 3
