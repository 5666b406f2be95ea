-- uses: access_topic_lines as access_lines, parsed_requests
SELECT 'download_totals' AS topic, NULL::BLOB AS record_key, package, min(epoch_ms(arrival_ts)) AS time_ms,
       sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure
FROM parsed_requests
WHERE arrival_ts IS NOT NULL
GROUP BY package, time_bucket(INTERVAL 10 SECOND, arrival_ts)
