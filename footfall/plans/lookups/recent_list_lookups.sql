WITH writes AS (
    SELECT
        request_id,
        row_limit,
        e.*,
        row_number() OVER newest_first AS list_pos,
        lag(processed_time, 1, requested_at) OVER newest_first
            <= processed_time + INTERVAL 24 HOUR AS survived
    FROM query_requests r
    JOIN stored_events e ON e.user_id = r.user_id AND processed_time <= requested_at
    WHERE kind = 'recent_events'
    WINDOW newest_first AS (PARTITION BY request_id ORDER BY processed_time DESC, id DESC)
)
SELECT request_id, list_pos::INTEGER AS list_pos, id, user_id, event_type, event_time, processed_time
FROM writes
WHERE list_pos <= least(coalesce(row_limit, 20), 100)
QUALIFY bool_and(survived) OVER (PARTITION BY request_id ORDER BY writes.list_pos)
