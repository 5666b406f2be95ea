-- uses: token_event_table
SELECT max(seq) FILTER (is_b) AS second_seq, first(seq ORDER BY ts, seq) AS first_seq, count(*) - 1 AS run_length,
       max(ts) AS match_ts, 'a' || string_agg(if(is_b, 'b', '') || event_value, '' ORDER BY ts, seq) AS match_label
FROM (SELECT *, count(*) FILTER (NOT is_a) OVER (ORDER BY ts DESC, seq DESC) AS run FROM token_event_table)
GROUP BY run
HAVING bool_or(is_a) AND bool_or(is_b)
