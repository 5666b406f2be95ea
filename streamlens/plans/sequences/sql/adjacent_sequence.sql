-- uses: token_event_table
SELECT seq AS first_seq, ts AS first_ts, event_value AS first_value,
       lead(seq) OVER along AS second_seq, lead(ts) OVER along AS second_ts,
       lead(event_value) OVER along AS second_value
FROM token_event_table
WINDOW along AS (ORDER BY ts, seq)
QUALIFY is_a AND lead(is_b) OVER along
