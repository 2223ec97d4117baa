WITH
-- include: operators/decoded_records.sql
SELECT
    topic, hour_start, delivered,
    delivered - records AS redelivered,
    dropped,
    records - dropped - kept AS rejected,
    kept AS "stored",
    coalesce(100 * kept / nullif(records - dropped, 0), 0) AS stored_pct
FROM (
    SELECT
        topic,
        date_trunc('hour', logged_at) AS hour_start,
        sum(deliveries)::BIGINT AS delivered,
        count(*) AS records,
        count(*) FILTER (coalesce(msg_value, '') = '' OR json_type(doc) = 'NULL') AS dropped,
        count(*) FILTER (acceptable) AS kept
    FROM decoded
    GROUP BY topic, hour_start
)
