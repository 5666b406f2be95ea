-- uses: adjacent_sequence
SELECT first_seq, second_seq, second_ts AS match_ts, 'a' || first_value || 'b' || second_value AS match_label
FROM adjacent_sequence
