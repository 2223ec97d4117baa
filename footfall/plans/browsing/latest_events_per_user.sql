SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, id DESC)::INTEGER AS row_pos,
    id, event_type, source, event_time, session_id, device_info, ip_address
FROM stored_events
QUALIFY row_pos <= 100
