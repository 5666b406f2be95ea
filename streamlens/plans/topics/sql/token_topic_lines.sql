-- uses: decoded_records
SELECT partition_id, record_offset, record_key, record_ts AS arrival_ts, raw_line
FROM decoded_records
WHERE topic = 'tokens'
