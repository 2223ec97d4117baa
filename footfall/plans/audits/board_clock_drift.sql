WITH hours AS (
    SELECT
        event_type,
        date_trunc('hour', processed_time) AS handled,
        date_trunc('hour', event_time) AS happened
    FROM stored_events
)
SELECT
    hour_start,
    event_type,
    count(*) FILTER (handled = hour_start) AS board_count,
    count(*) FILTER (happened = hour_start) AS table_count,
    count(*) FILTER (happened < hour_start) AS late_in,
    count(*) FILTER (happened > hour_start) AS early_in,
    count(*) FILTER (handled <> hour_start) AS moved_out
FROM (SELECT *, unnest(list_distinct([handled, happened])) AS hour_start FROM hours)
GROUP BY hour_start, event_type
