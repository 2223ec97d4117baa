WITH
-- include: operators/decoded_records.sql
,
-- include: operators/committed_offsets.sql
SELECT
    topic, partition_no, offset_no,
    count(id) AS stored_rows,
    CASE
        WHEN stored_rows > 1 THEN 'duplicated'
        WHEN stored_rows = 1 THEN 'stored'
        WHEN NOT acceptable THEN 'skipped'
        WHEN offset_no < next_offset THEN 'lost'
        ELSE 'pending'
    END AS status
FROM decoded
LEFT JOIN stored_events USING (topic, partition_no, offset_no)
LEFT JOIN committed_offsets USING (topic, partition_no)
GROUP BY topic, partition_no, offset_no, acceptable, next_offset
