-- uses: decoded_records
SELECT partition_id, record_offset, record_ts, if(record_ts IS NULL, 'clock', 'record') AS stamp_source, raw_line
FROM decoded_records
WHERE topic = 'access'
