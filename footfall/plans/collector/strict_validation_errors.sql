WITH
-- include: operators/decoded_requests.sql
SELECT request_id, -1 AS event_pos, 'body' AS field, 'Unreadable' AS message
FROM bodies WHERE elements IS NULL
UNION ALL
SELECT request_id, event_pos, 'event', 'Malformed' FROM decoded WHERE NOT well_formed
UNION ALL
SELECT request_id, event_pos, 'userId', 'User ID cannot be empty'
FROM decoded WHERE well_formed AND blank_user
UNION ALL
SELECT request_id, event_pos, 'eventType', 'Event type cannot be empty'
FROM decoded WHERE well_formed AND blank_type
UNION ALL
SELECT request_id, event_pos, 'source', 'Source cannot be empty'
FROM decoded WHERE well_formed AND blank_source
UNION ALL
SELECT request_id, event_pos, 'eventTime', 'Event time cannot be null'
FROM decoded WHERE well_formed AND sent_time IS NULL
