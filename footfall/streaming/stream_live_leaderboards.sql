WITH
-- include: operators/decoded_records.sql
SELECT
    board,
    row_number() OVER (PARTITION BY board ORDER BY count(*) DESC, member DESC)::INTEGER AS rank,
    member,
    count(*) AS event_count
FROM (
    SELECT unnest(['type', 'user']) AS board, unnest([event_type, user_id]) AS member
    FROM decoded
    WHERE acceptable
)
GROUP BY board, member
QUALIFY rank <= 10
