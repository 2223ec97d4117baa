WITH sessions AS (
    SELECT
        source,
        string_agg(
            coalesce(
                list_position(
                    ['PRODUCT_VIEW', 'ADD_TO_CART', 'CHECKOUT', 'PURCHASE'], upper(event_type)
                ),
                0
            )::VARCHAR,
            '' ORDER BY event_time, id
        ) AS trail
    FROM stored_events
    WHERE session_id <> ''
    GROUP BY source, session_id
),
steps AS (
    SELECT source, step_no, step_type, count(*) FILTER (trail LIKE wanted) AS session_count
    FROM (
        SELECT
            *,
            unnest([1, 2, 3, 4]) AS step_no,
            unnest(['PRODUCT_VIEW', 'ADD_TO_CART', 'CHECKOUT', 'PURCHASE']) AS step_type,
            unnest(['%1%', '%1%2%', '%1%2%3%', '%1%2%3%4%']) AS wanted
        FROM sessions
    )
    GROUP BY source, step_no, step_type
)
SELECT
    *,
    100 * session_count / nullif(lag(session_count) OVER (PARTITION BY source ORDER BY step_no), 0)
        AS conversion_pct
FROM steps
