WITH reads AS (
    SELECT
        request_id,
        requested_at,
        time_bucket(
            INTERVAL 5 MINUTE, least(requested_at, (SELECT max(processed_time) FROM stored_events))
        ) AS snapshot_time
    FROM query_requests
    WHERE kind = 'top_snapshot'
)
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY count(*) DESC, event_type DESC
    )::INTEGER AS rank,
    event_type,
    count(*) AS event_count,
    snapshot_time,
    snapshot_time + INTERVAL 1 HOUR AS valid_until
FROM reads JOIN stored_events ON processed_time < snapshot_time
WHERE requested_at < snapshot_time + INTERVAL 1 HOUR
GROUP BY request_id, event_type, snapshot_time
QUALIFY rank <= 10
