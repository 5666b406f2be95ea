-- uses: decoded_records
SELECT record_offset AS seq, record_ts AS arrival_ts, NULL AS edge_host, raw_line
FROM decoded_records
WHERE topic = 'access'
