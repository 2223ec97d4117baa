SELECT 'total' AS section, 1 AS rank, NULL::VARCHAR AS event_type, count(*) AS event_count
FROM stored_events
UNION ALL BY NAME
SELECT
    'recent' AS section,
    row_number() OVER (ORDER BY processed_time DESC, id DESC)::INTEGER AS rank,
    user_id, event_type, source, event_time, processed_time, topic, partition_no, offset_no
FROM stored_events
QUALIFY rank <= 5
UNION ALL BY NAME
SELECT
    'type' AS section,
    row_number() OVER (ORDER BY count(*) DESC, event_type DESC)::INTEGER AS rank,
    event_type, count(*) AS event_count
FROM stored_events
GROUP BY event_type
UNION ALL BY NAME
SELECT
    'encoding' AS section,
    row_number() OVER (ORDER BY id)::INTEGER AS rank,
    user_id, event_type, hex(substring(event_data, 1, 20)) AS hex_sample
FROM stored_events
WHERE event_data IS NOT NULL
QUALIFY rank <= 3
