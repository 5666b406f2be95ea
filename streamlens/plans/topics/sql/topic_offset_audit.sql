WITH steps AS (
    SELECT topic, partition_id, record_offset, count(*) AS fetches,
           record_offset - lag(record_offset) OVER along - 1 AS skipped,
           record_ts < lag(record_ts) OVER along AS is_reversal
    FROM topic_records
    GROUP BY topic, partition_id, record_offset, record_ts
    WINDOW along AS (PARTITION BY topic, partition_id ORDER BY record_offset)
)
SELECT topic, partition_id, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) AS record_count, sum(fetches - 1)::BIGINT AS repeat_count,
       last_offset - first_offset + 1 - record_count AS missing_offsets, count(*) FILTER (skipped > 0) AS gap_count,
       coalesce(max(skipped), 0) AS largest_gap, count(*) FILTER (is_reversal) AS time_reversals
FROM steps
GROUP BY topic, partition_id
