SELECT 'total' AS section, 1 AS rank, NULL::VARCHAR AS event_type, count(*) AS event_count
FROM stored_events
UNION ALL BY NAME
SELECT
    'type' AS section,
    row_number() OVER (ORDER BY count(*) DESC, event_type DESC)::INTEGER AS rank,
    event_type, count(*) AS event_count, min(event_time) AS first_event, max(event_time) AS last_event
FROM stored_events
GROUP BY event_type
UNION ALL BY NAME
SELECT
    'latest' AS section,
    row_number() OVER (ORDER BY event_time DESC, id DESC)::INTEGER AS rank,
    id, user_id, event_type, source, event_time, substring(event_data, 1, 100) AS data_sample,
    session_id, device_info, ip_address, processed_time
FROM stored_events
QUALIFY rank <= 10
