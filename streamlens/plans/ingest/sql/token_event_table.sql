-- uses: parsed_tokens
SELECT seq, producer_id, arrival_ts AS ts, event_type, event_value, parse_status,
       event_type = 'a' AS is_a, event_type = 'b' AS is_b
FROM parsed_tokens
