WITH
-- include: operators/payload_fields.sql
SELECT
    term,
    count(*) AS searches,
    count(DISTINCT user_id) AS user_count,
    count(*) FILTER (results = 0) AS zero_result_searches,
    avg(results) AS mean_results
FROM (
    SELECT
        user_id,
        trim(regexp_replace(lower(field['query']), '[\x00-\x20]+', ' ', 'g'), ' ') AS term,
        CASE WHEN regexp_full_match(field['results'], '\d{1,9}') THEN field['results']::BIGINT END
            AS results
    FROM payloads
    WHERE kind = 'SEARCH'
)
WHERE term <> ''
GROUP BY term
