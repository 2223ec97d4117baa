WITH RECURSIVE asked AS (
    SELECT
        request_id, kind, user_id, requested_at,
        if(kind = 'user_summary', 0, least(coalesce(row_limit, 100), 1000)) AS size,
        row_number() OVER (PARTITION BY user_id, size ORDER BY requested_at, request_id) AS turn,
        kind = 'user_summary' OR EXISTS (
            FROM stored_events e WHERE e.user_id = r.user_id AND processed_time <= requested_at
        ) AS can_fill
    FROM query_requests r
    WHERE user_id IS NOT NULL AND (
        kind = 'user_summary'
        OR kind = 'user_events' AND event_type IS NULL AND coalesce(row_limit, 100) > 0
    )
),
replay AS (
    SELECT DISTINCT user_id, size, 0::BIGINT AS turn, false AS hit, NULL::TIMESTAMP AS last_fill
    FROM asked
    UNION ALL
    SELECT
        a.user_id, a.size, a.turn,
        coalesce(requested_at < last_fill + INTERVAL 1 HOUR, false) AS is_fresh,
        if(can_fill AND NOT is_fresh, requested_at, last_fill)
    FROM replay r
    JOIN asked a ON a.user_id = r.user_id AND a.size = r.size AND a.turn = r.turn + 1
)
SELECT
    request_id, kind, user_id, hit,
    if(hit, last_fill, NULL) AS filled_at,
    (
        SELECT count(*)
        FROM stored_events e
        WHERE hit AND e.user_id = asked.user_id
            AND processed_time > last_fill AND processed_time <= requested_at
    ) AS unseen_events
FROM asked JOIN replay USING (user_id, size, turn)
