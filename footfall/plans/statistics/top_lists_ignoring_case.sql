WITH counts AS (
    SELECT
        board,
        upper(regexp_replace(spelling, ' +$', '')) AS member,
        count(*) AS event_count,
        count(DISTINCT spelling) AS spellings
    FROM (
        SELECT unnest(['type', 'user']) AS board, unnest([event_type, user_id]) AS spelling
        FROM stored_events
    )
    GROUP BY ALL
)
SELECT
    board,
    row_number() OVER (PARTITION BY board ORDER BY event_count DESC, member DESC)::INTEGER AS rank,
    member, event_count, spellings
FROM counts
QUALIFY rank <= CASE board WHEN 'type' THEN 10 ELSE 20 END
