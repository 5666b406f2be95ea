-- uses: token_event_table
SELECT first_type, second_type, count(*) AS pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY first_type) AS pair_share,
       avg(gap_ms) AS mean_gap_ms, max(gap_ms) AS max_gap_ms
FROM (
    SELECT event_type AS first_type, lead(event_type) OVER along AS second_type,
           date_diff('millisecond', ts, lead(ts) OVER along) AS gap_ms
    FROM token_event_table
    WINDOW along AS (ORDER BY ts, seq)
)
WHERE second_type IS NOT NULL
GROUP BY first_type, second_type
