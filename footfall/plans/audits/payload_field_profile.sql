WITH RECURSIVE visited AS (
    SELECT id, event_type, '$' AS json_path, event_data::JSON AS value
    FROM stored_events
    WHERE json_valid(event_data)
    UNION ALL
    SELECT
        v.id,
        event_type,
        json_path || CASE json_type(v.value) WHEN 'ARRAY' THEN '[]' ELSE '.' || child.key END,
        child.value
    FROM visited v, json_each(v.value) child
    WHERE json_type(v.value) IN ('OBJECT', 'ARRAY')
),
kinds AS (
    SELECT
        id, event_type, json_path,
        CASE
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value))
        END AS json_kind
    FROM visited
    UNION ALL
    SELECT id, event_type, '$', CASE WHEN event_data IS NULL THEN 'absent' ELSE 'invalid' END
    FROM stored_events
    WHERE json_valid(event_data) IS NOT TRUE
)
SELECT event_type, json_path, json_kind, count(*) AS value_count, count(DISTINCT id) AS event_count
FROM kinds
GROUP BY ALL
