-- uses: topic_line_source
SELECT partition_id, record_offset, 'access_copy' AS topic, NULL::BLOB AS record_key, encode(raw_line) AS payload
FROM topic_line_source
WHERE raw_line IS NOT NULL
