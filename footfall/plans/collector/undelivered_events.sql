WITH
-- include: operators/decoded_requests.sql
, sends AS (
    SELECT
        request_id,
        event_pos,
        count(*) AS attempts,
        count(*) - count(error_text) AS successes,
        first(error_text ORDER BY finished_at DESC, error_text DESC) AS last_error
    FROM (SELECT DISTINCT * FROM send_receipts)
    GROUP BY request_id, event_pos
)
SELECT
    request_id,
    event_pos,
    received_at,
    -- include: functions/standard_topic.sql
    AS topic,
    upper(event_type) IN ('PURCHASE', 'CHECKOUT', 'LOGIN_FAILURE') AS critical,
    user_id,
    event_type,
    coalesce(attempts, 0) AS attempts,
    last_error
FROM decoded
LEFT JOIN sends USING (request_id, event_pos)
WHERE acceptable AND coalesce(successes, 0) = 0
