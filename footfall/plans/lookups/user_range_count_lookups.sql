SELECT request_id, r.user_id, count(id) AS event_count
FROM query_requests r
LEFT JOIN stored_events e ON e.user_id = r.user_id AND event_time BETWEEN start_time AND end_time
WHERE kind = 'user_range_count'
GROUP BY ALL
