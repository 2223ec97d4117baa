-- Fragment: `committed_offsets` has the commit in force for each log partition.
committed_offsets AS (
    SELECT topic, partition_no, last(next_offset ORDER BY committed_at, next_offset) AS next_offset
    FROM offset_commits
    GROUP BY topic, partition_no
)
