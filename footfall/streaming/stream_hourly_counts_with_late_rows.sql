SELECT
    hour_start,
    event_type,
    count(*) FILTER (processed_time < hour_start + INTERVAL 2 HOUR) AS on_time_count,
    count(*) - on_time_count AS late_count,
    count(*) AS corrected_count
FROM (SELECT *, date_trunc('hour', event_time) AS hour_start FROM stored_events)
GROUP BY hour_start, event_type
