-- uses: token_event_table, adjacent_sequence
WITH punctual AS (
    SELECT * FROM token_event_table QUALIFY ts >= max(ts) OVER (ORDER BY seq) - INTERVAL 1 SECOND
), seen AS (
    SELECT seq AS first_seq, lead(seq) OVER along AS second_seq
    FROM punctual
    WINDOW along AS (ORDER BY ts, seq)
    QUALIFY is_a AND lead(is_b) OVER along
)
SELECT first_seq, second_seq,
       CASE WHEN seen.first_seq IS NULL THEN 'lost' WHEN first_ts IS NULL THEN 'spurious' ELSE 'kept' END AS verdict
FROM adjacent_sequence FULL JOIN seen USING (first_seq, second_seq)
