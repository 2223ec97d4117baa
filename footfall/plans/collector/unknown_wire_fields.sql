WITH sent AS (
    SELECT
        request_id,
        received_at,
        unnest(
            CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') ELSE [doc::JSON] END
        ) AS event
    FROM (
        SELECT DISTINCT request_id, received_at, CASE WHEN json_valid(body) THEN body END AS doc
        FROM collect_requests
    )
)
SELECT
    field,
    count(*) AS event_count,
    count(DISTINCT request_id) AS request_count,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM (SELECT request_id, received_at, unnest(list_distinct(json_keys(event))) AS field FROM sent)
WHERE field NOT IN (
    'userId', 'eventType', 'source', 'eventTime', 'eventData', 'sessionId', 'deviceInfo', 'ipAddress'
)
GROUP BY field
