WITH writes AS (
    SELECT
        request_id,
        e.event_type,
        row_number() OVER newest_first AS place,
        lag(processed_time, 1, requested_at) OVER newest_first
            <= processed_time + INTERVAL 24 HOUR AS survived
    FROM query_requests r
    JOIN stored_events e ON e.user_id = r.user_id AND processed_time <= requested_at
    WHERE kind = 'recent_events'
    WINDOW newest_first AS (PARTITION BY request_id ORDER BY processed_time DESC, id DESC)
),
entries AS (
    SELECT request_id, event_type
    FROM writes
    WHERE place <= 50
    QUALIFY bool_and(survived) OVER (PARTITION BY request_id ORDER BY place)
),
counts AS (
    SELECT
        request_id,
        coalesce(e.event_type, '') AS event_type,
        user_id,
        count(e.event_type) AS type_count,
        (sum(type_count) OVER request)::BIGINT AS recent_events,
        count(e.event_type) OVER request AS distinct_types,
        recent_events + 10 * distinct_types AS event_count
    FROM query_requests LEFT JOIN entries e USING (request_id)
    WHERE kind = 'recent_events'
    GROUP BY request_id, user_id, e.event_type
    WINDOW request AS (PARTITION BY request_id)
)
SELECT
    * EXCLUDE (event_count),
    event_count::DOUBLE AS activity_score,
    -- include: functions/activity_level.sql
    AS activity_level
FROM counts
