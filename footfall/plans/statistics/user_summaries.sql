WITH counts AS (
    SELECT
        user_id,
        event_type,
        count(*) AS type_count,
        count(*) FILTER (event_time BETWEEN clock - INTERVAL 30 DAY AND clock) AS recent
    FROM (SELECT *, max(processed_time) OVER () AS clock FROM stored_events)
    GROUP BY user_id, event_type
)
SELECT
    user_id,
    event_type,
    type_count,
    sum(type_count) OVER (PARTITION BY user_id)::BIGINT AS total_events,
    sum(recent) OVER (PARTITION BY user_id)::BIGINT AS recent_30d
FROM counts
UNION ALL
SELECT DISTINCT user_id, '', 0, 0, 0
FROM query_requests ANTI JOIN stored_events USING (user_id)
WHERE kind = 'user_summary' AND user_id IS NOT NULL
