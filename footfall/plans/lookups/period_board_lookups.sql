WITH writes AS (
    SELECT *, strftime(processed_time, '%Y-%m-%d-%H') AS period_text, INTERVAL 24 HOUR AS lifetime
    FROM stored_events
    UNION ALL
    SELECT *, strftime(processed_time, '%Y-%m-%d'), INTERVAL 7 DAY FROM stored_events
)
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY count(*) DESC, w.event_type DESC
    )::INTEGER AS rank,
    period_text,
    w.event_type,
    count(*) AS event_count
FROM query_requests JOIN writes w USING (period_text)
WHERE kind = 'period_stats' AND processed_time <= requested_at
GROUP BY request_id, requested_at, row_limit, period_text, w.event_type
QUALIFY rank <= coalesce(row_limit, 10)
    AND max(max(processed_time + lifetime)) OVER (PARTITION BY request_id) >= requested_at
