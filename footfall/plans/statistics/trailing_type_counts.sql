WITH periods AS (
    SELECT
        unnest(['hour', 'day', 'week', 'month']) AS period,
        end_time - unnest([INTERVAL 1 HOUR, INTERVAL 1 DAY, INTERVAL 7 DAY, INTERVAL 1 MONTH])
            AS start_time,
        end_time
    FROM (SELECT max(processed_time) AS end_time FROM stored_events)
)
SELECT
    event_type, period, start_time, end_time, count(*) FILTER (event_time >= start_time) AS event_count
FROM periods JOIN stored_events ON event_time BETWEEN end_time - INTERVAL 1 MONTH AND end_time
GROUP BY event_type, period, start_time, end_time
