-- Fragment: `payloads` has the stored events with their canonical type as `kind`, and a map
-- `field` from the name of each top-level string, number or boolean of the payload to its text.
payloads AS (
    SELECT
        *,
        map_from_entries([
            (key, json_extract_string(doc, '$.' || key))
            FOR key IN [
                'page', 'referrer', 'element', 'position', 'query', 'results', 'product_id',
                'amount', 'notice_id', 'duration', 'action'
            ]
            IF json_type(doc, '$.' || key) NOT IN ('OBJECT', 'ARRAY', 'NULL')
        ]) AS field
    FROM (
        SELECT *, upper(event_type) AS kind, CASE WHEN json_valid(event_data) THEN event_data END AS doc
        FROM stored_events
    )
)
