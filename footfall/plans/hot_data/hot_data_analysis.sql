WITH hot_types AS (
    -- include: plans/statistics/top_event_types.sql
),
active_users AS (
    -- include: plans/statistics/top_active_users.sql
),
hourly_lists AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY hour_start ORDER BY event_count DESC, event_type DESC) AS rank
    FROM (
        SELECT date_trunc('hour', processed_time) AS hour_start, event_type, count(*) AS event_count
        FROM stored_events
        GROUP BY ALL
    )
    QUALIFY rank <= 10
)
SELECT
    'hot_type' AS section, rank, event_type AS member, event_count, level,
    NULL::BIGINT AS previous_count, NULL::DOUBLE AS growth_pct
FROM hot_types
UNION ALL
SELECT 'active_user', *, NULL, NULL FROM active_users
UNION ALL
SELECT
    'trend', c.rank::INTEGER, c.event_type, c.event_count, NULL, coalesce(p.event_count, 0),
    coalesce(100 * (c.event_count - p.event_count) / p.event_count, 100) AS growth
FROM hourly_lists c
LEFT JOIN hourly_lists p
    ON p.event_type = c.event_type AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
WHERE c.hour_start = (SELECT max(hour_start) FROM hourly_lists) AND abs(growth) > 20
