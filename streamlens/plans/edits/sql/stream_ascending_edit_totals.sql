-- uses: stored_edits
SELECT user_name, time_bucket(INTERVAL 3 SECOND, edit_ts) AS window_start, count(*) AS edits,
       sum(change)::BIGINT AS net_bytes
FROM stored_edits
WHERE window_start + INTERVAL 3 SECOND <= (SELECT max(edit_ts) FROM stored_edits)
GROUP BY ALL
