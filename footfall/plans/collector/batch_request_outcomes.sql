WITH batches AS (
    SELECT DISTINCT
        request_id,
        CASE
            WHEN NOT json_valid(body) THEN NULL
            WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
        END AS elements
    FROM collect_requests
    WHERE endpoint = '/collect/batch'
),
elements AS (
    SELECT
        request_id,
        generate_subscripts(elements, 1) - 1 AS event_pos,
        coalesce(
            upper(unnest(elements) ->> '$.eventType') IN ('PURCHASE', 'CHECKOUT', 'LOGIN_FAILURE'),
            false
        ) AS critical
    FROM batches
),
judged AS (
    SELECT
        *,
        EXISTS (
            SELECT 1 FROM send_receipts r
            WHERE r.request_id = e.request_id AND r.event_pos = e.event_pos AND (
                NOT e.critical
                OR (r.error_text IS NULL AND r.finished_at <= r.sent_at + INTERVAL 5 SECOND)
            )
        ) AS ok
    FROM elements e
)
SELECT
    request_id,
    count(event_pos) AS total_events,
    count(*) FILTER (ok) AS ok_events,
    count(*) FILTER (critical) AS critical_events,
    CASE
        WHEN count(batches.elements) = 0 THEN 'UNREADABLE'
        WHEN ok_events = total_events THEN 'ACCEPTED'
        ELSE 'PARTIAL'
    END AS status
FROM batches LEFT JOIN judged USING (request_id)
GROUP BY request_id
