-- uses: token_event_table
SELECT seq AS first_seq, lead(seq) OVER along AS second_seq, producer_id, lead(ts) OVER along AS match_ts,
       'a' || event_value || 'b' || lead(event_value) OVER along AS match_label
FROM token_event_table
WINDOW along AS (PARTITION BY producer_id ORDER BY ts, seq)
QUALIFY is_a AND lead(is_b) OVER along
