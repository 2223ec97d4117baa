SELECT
    request_id,
    e.event_type,
    count(*) AS event_count,
    count(*) FILTER (
        date_trunc('hour', event_time) BETWEEN start_time AND end_time - INTERVAL 1 HOUR
    ) AS rollup_count,
    event_count - rollup_count AS edge_count
FROM query_requests JOIN stored_events e ON event_time BETWEEN start_time AND end_time
WHERE kind = 'range_stats'
GROUP BY request_id, e.event_type
