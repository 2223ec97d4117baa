SELECT request_id, page.*
FROM cursor_requests r, LATERAL (
    SELECT
        (row_number() OVER (ORDER BY event_time DESC, id DESC))::INTEGER AS row_pos,
        id, user_id, event_type, source, event_time, session_id, device_info, ip_address
    FROM stored_events e
    WHERE e.event_type = coalesce(r.event_type, e.event_type)
        AND (after_id IS NULL OR event_time < after_time OR event_time = after_time AND id < after_id)
    QUALIFY row_pos <= 100
) page
WHERE (after_time IS NULL) = (after_id IS NULL) AND row_pos <= coalesce(row_limit, 20)
