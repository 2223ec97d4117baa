WITH paths AS (
    SELECT
        session_id,
        upper(event_type) AS first_type,
        lead(upper(event_type), 1) OVER in_order AS second_type,
        lead(upper(event_type), 2) OVER in_order AS third_type
    FROM stored_events
    WHERE session_id <> ''
    WINDOW in_order AS (PARTITION BY session_id ORDER BY event_time, id)
)
SELECT
    row_number() OVER (
        ORDER BY count(*) DESC, first_type DESC, second_type DESC, third_type DESC
    )::INTEGER AS rank,
    first_type, second_type, third_type,
    count(*) AS occurrences,
    count(DISTINCT session_id) AS session_count
FROM paths
WHERE third_type IS NOT NULL
GROUP BY first_type, second_type, third_type
QUALIFY rank <= 100
