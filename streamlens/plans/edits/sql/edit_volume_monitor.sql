-- uses: stored_edits
SELECT user_name, time_bucket(INTERVAL 3 SECOND, arrival_ts) AS window_start, sum(change)::BIGINT AS net_bytes,
       '(' || coalesce(user_name, 'null') || ',' || net_bytes || ')' AS total_text
FROM stored_edits
GROUP BY user_name, window_start
