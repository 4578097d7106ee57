WITH offsets AS (
    SELECT topic, partition_no, offset_no, count(*) AS n,
        lead(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no)
            - offset_no - 1 AS gap
    FROM topic_messages
    GROUP BY topic, partition_no, offset_no
)
SELECT topic, partition_no, sum(n)::BIGINT AS n_rows, count(*) AS n_offsets,
    n_rows - n_offsets AS n_redelivered,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(*) FILTER (gap > 0) AS n_gaps,
    last_offset - first_offset + 1 - n_offsets AS n_lost,
    coalesce(max(gap), 0) AS longest_gap,
    min(offset_no + 1) FILTER (gap IS DISTINCT FROM 0) AS resume_offset
FROM offsets
GROUP BY topic, partition_no
