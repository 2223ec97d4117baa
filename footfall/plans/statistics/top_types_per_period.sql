WITH keyed AS (
    SELECT strftime(processed_time, '%Y-%m-%d-%H') AS period, event_type FROM stored_events
    UNION ALL
    SELECT strftime(processed_time, '%Y-%m-%d'), event_type FROM stored_events
)
SELECT
    period,
    row_number() OVER (PARTITION BY period ORDER BY count(*) DESC, event_type DESC)::INTEGER AS rank,
    event_type,
    count(*) AS event_count
FROM keyed
GROUP BY period, event_type
QUALIFY rank <= 10
