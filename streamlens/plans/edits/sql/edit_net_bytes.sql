-- uses: stored_edits
SELECT user_name, time_bucket(INTERVAL 3 SECOND, arrival_ts) AS window_start,
       window_start + INTERVAL 3 SECOND AS window_end, count(*) AS edits, sum(change)::BIGINT AS net_bytes
FROM stored_edits
GROUP BY user_name, window_start
