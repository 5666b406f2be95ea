-- uses: unread_token_lines as token_lines, parsed_tokens
SELECT partition_id AS first_partition, record_offset AS first_offset,
       lead(partition_id) OVER along AS second_partition, lead(record_offset) OVER along AS second_offset,
       'a' || event_value || 'b' || lead(event_value) OVER along AS match_label
FROM parsed_tokens
WINDOW along AS (ORDER BY partition_id, record_offset)
QUALIFY event_type = 'a' AND lead(event_type) OVER along = 'b'
