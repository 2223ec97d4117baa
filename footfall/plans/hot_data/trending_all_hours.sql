WITH hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS event_count
    FROM stored_events
    GROUP BY ALL
)
SELECT
    c.hour_start,
    c.event_type,
    c.event_count AS current_count,
    coalesce(p.event_count, 0) AS previous_count,
    coalesce(100 * (c.event_count - p.event_count) / p.event_count, 100) AS growth_pct
FROM hours c
LEFT JOIN hours p ON p.event_type = c.event_type AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
WHERE c.hour_start > (SELECT min(hour_start) FROM hours) AND abs(growth_pct) > 20
