SELECT
    row_number() OVER (ORDER BY event_time DESC, id DESC)::INTEGER AS row_pos,
    count(*) OVER () AS total_elements,
    (count(*) OVER () + 19) // 20 AS total_pages,
    id, user_id, event_type, source, event_time, session_id, device_info, ip_address
FROM stored_events
QUALIFY row_pos <= 20
