WITH periods AS (
    SELECT
        request_id,
        event_type,
        coalesce(nullif(period_text, ''), 'day') AS period_text,
        requested_at - CASE lower(period_text)
            WHEN 'hour' THEN INTERVAL 1 HOUR
            WHEN 'week' THEN INTERVAL 7 DAY
            WHEN 'month' THEN INTERVAL 1 MONTH
            ELSE INTERVAL 1 DAY
        END AS start_time,
        requested_at AS end_time
    FROM query_requests
    WHERE kind = 'type_period'
)
SELECT p.*, count(id) AS event_count
FROM periods p
LEFT JOIN stored_events e
    ON e.event_type = p.event_type AND event_time BETWEEN start_time AND end_time
GROUP BY ALL
