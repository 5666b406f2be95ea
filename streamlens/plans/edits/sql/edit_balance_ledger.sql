-- uses: edit_feed_ingest
SELECT user_name, sum(byte_diff)::BIGINT AS net_bytes FROM edit_feed_ingest WHERE parse_status = 'ok' GROUP BY user_name
