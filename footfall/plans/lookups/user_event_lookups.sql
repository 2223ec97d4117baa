SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY event_time DESC, id DESC)::INTEGER AS row_pos,
    id, e.user_id, e.event_type, source, event_time, session_id, device_info, ip_address
FROM query_requests r
JOIN stored_events e ON e.user_id = r.user_id AND e.event_type = coalesce(r.event_type, e.event_type)
WHERE kind = 'user_events'
QUALIFY row_pos <= least(coalesce(row_limit, 100), 1000)
