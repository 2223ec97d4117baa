SELECT id, user_id, event_type, source, event_time, session_id, device_info, ip_address
FROM stored_events
ORDER BY event_time DESC, id DESC
