WITH lists AS (
    SELECT
        *, row_number() OVER (PARTITION BY list_type ORDER BY event_time DESC, id DESC) AS list_no
    FROM (SELECT *, unnest([NULL, event_type]) AS list_type FROM stored_events)
),
pages AS (
    SELECT
        request_id,
        r.event_type AS list_type,
        least(coalesce(row_limit, 20), 100)::BIGINT AS size,
        coalesce(page_no, 0) * size AS skipped,
        (SELECT count(*) FROM lists l WHERE l.list_type IS NOT DISTINCT FROM r.event_type) AS total
    FROM query_requests r
    WHERE kind = 'event_page' AND size >= 1 AND skipped >= 0
)
SELECT
    request_id,
    coalesce(list_no - skipped, 0)::INTEGER AS row_pos,
    total AS total_elements,
    (total + size - 1) // size AS total_pages,
    id, user_id, event_type, source, event_time, session_id, device_info, ip_address
FROM pages p
LEFT JOIN lists l
    ON l.list_type IS NOT DISTINCT FROM p.list_type AND list_no BETWEEN skipped + 1 AND skipped + size
