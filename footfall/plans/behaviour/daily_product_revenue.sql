WITH
-- include: operators/payload_fields.sql
,
purchases AS (
    SELECT DISTINCT
        user_id, event_time, session_id, event_data,
        field['product_id'] AS product_id,
        CASE
            WHEN json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(field['amount'], '-?\d+(\.\d+)?')
            THEN try_cast(field['amount'] AS DECIMAL(38, 20))
        END AS stated
    FROM payloads
    WHERE kind = 'PURCHASE' AND field['product_id'] IS NOT NULL
)
SELECT
    event_time::DATE AS purchase_date,
    product_id,
    count(*) AS purchases,
    count(DISTINCT user_id) AS buyers,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
    count(*) - count(amount) AS unpriced
FROM (
    SELECT *, CASE WHEN abs(stated) < 1000000000000::DECIMAL(38, 20) THEN round(stated, 2) END AS amount
    FROM purchases
)
GROUP BY ALL
