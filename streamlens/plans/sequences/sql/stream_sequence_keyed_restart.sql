-- uses: token_topic_lines as token_lines, parsed_tokens
SELECT partition_id, record_offset, record_key, lead(arrival_ts) OVER along AS match_ts,
       'a' || event_value || 'b' || lead(event_value) OVER along AS match_label
FROM parsed_tokens
WHERE arrival_ts IS NOT NULL
WINDOW along AS (PARTITION BY record_key ORDER BY arrival_ts, partition_id, record_offset)
QUALIFY event_type = 'a' AND lead(event_type) OVER along = 'b'
