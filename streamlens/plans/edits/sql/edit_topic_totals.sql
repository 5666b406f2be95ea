-- uses: edit_topic_lines as edit_feed_lines, edit_feed_ingest
SELECT user_name, time_bucket(INTERVAL 3 SECOND, arrival_ts) AS window_start,
       window_start + INTERVAL 3 SECOND AS window_end, count(*) AS edits, sum(byte_diff)::BIGINT AS net_bytes
FROM edit_feed_ingest
WHERE parse_status = 'ok' AND arrival_ts IS NOT NULL
GROUP BY user_name, window_start
