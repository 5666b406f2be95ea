-- uses: edit_feed_ingest
SELECT user_name, time_bucket(INTERVAL 3 SECOND, arrival_ts) AS window_start, sum(byte_diff)::BIGINT AS net_bytes,
       'edit_totals' AS topic, NULL::BLOB AS record_key, '(' || user_name || ',' || net_bytes || ')' AS payload_text
FROM edit_feed_ingest
WHERE parse_status = 'ok'
GROUP BY user_name, window_start
