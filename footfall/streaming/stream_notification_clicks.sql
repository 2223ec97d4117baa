WITH
-- include: operators/payload_fields.sql
,
signals AS (SELECT user_id, field['notice_id'] AS notice_id, kind, event_time FROM payloads)
SELECT r.user_id, r.notice_id, r.event_time AS received_at, min(c.event_time) AS clicked_at
FROM signals r
LEFT JOIN signals c
    ON c.kind = 'NOTIFICATION_CLICKED' AND c.user_id = r.user_id AND c.notice_id = r.notice_id
    AND c.event_time BETWEEN r.event_time AND r.event_time + INTERVAL 1 HOUR
WHERE r.kind = 'NOTIFICATION_RECEIVED' AND r.notice_id IS NOT NULL
GROUP BY ALL
