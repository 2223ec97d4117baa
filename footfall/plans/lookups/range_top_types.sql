SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY count(*) DESC, e.event_type DESC
    )::INTEGER AS rank,
    e.event_type,
    count(*) AS event_count
FROM query_requests JOIN stored_events e ON event_time BETWEEN start_time AND end_time
WHERE kind = 'range_stats'
GROUP BY request_id, row_limit, e.event_type
QUALIFY rank <= coalesce(row_limit, 10)
