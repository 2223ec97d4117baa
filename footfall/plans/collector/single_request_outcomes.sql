WITH messages AS (
    SELECT DISTINCT request_id, endpoint, body AS wire
    FROM collect_requests
    WHERE endpoint IN ('/collect', '/api/events')
),
-- include: operators/decoded_wire_events.sql
,
confirmations AS (
    SELECT request_id, min(finished_at) AS earliest
    FROM send_receipts
    WHERE event_pos = 0 AND error_text IS NULL AND finished_at <= sent_at + INTERVAL 5 SECOND
    GROUP BY request_id
)
SELECT
    request_id,
    endpoint,
    if(well_formed, decoded.event_type, NULL) AS event_type,
    CASE
        WHEN NOT well_formed THEN 'UNREADABLE'
        WHEN NOT acceptable THEN 'INVALID'
        WHEN endpoint = '/api/events'
            OR upper(decoded.event_type) NOT IN ('PURCHASE', 'CHECKOUT', 'LOGIN_FAILURE')
            THEN 'ACCEPTED'
        WHEN earliest IS NOT NULL THEN 'CONFIRMED'
        ELSE 'DELIVERY_FAILED'
    END AS status,
    if(status = 'CONFIRMED', earliest, NULL) AS confirmed_at
FROM decoded LEFT JOIN confirmations USING (request_id)
