-- uses: decoded_records, last_commits
SELECT partition_id, record_offset, record_ts AS arrival_ts, raw_line
FROM decoded_records JOIN last_commits USING (topic, partition_id)
WHERE group_name = 'monitor' AND topic = 'tokens'
QUALIFY next_offset BETWEEN min(record_offset) OVER (PARTITION BY partition_id) AND record_offset
