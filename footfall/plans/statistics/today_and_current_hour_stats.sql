WITH scopes AS (
    SELECT
        unnest(['today', 'current_hour']) AS scope,
        unnest([date_trunc('day', query_time), date_trunc('hour', query_time)]) AS start_time,
        unnest([strftime(query_time, '%Y-%m-%d'), strftime(query_time, '%Y-%m-%d %H:00')])
            AS period_label,
        query_time
    FROM (SELECT max(processed_time) AS query_time FROM stored_events)
)
SELECT
    scope,
    row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, event_type DESC)::INTEGER AS rank,
    event_type,
    count(*) AS event_count,
    period_label,
    query_time
FROM scopes JOIN stored_events ON event_time BETWEEN start_time AND query_time
GROUP BY scope, event_type, period_label, query_time
QUALIFY rank <= 10
