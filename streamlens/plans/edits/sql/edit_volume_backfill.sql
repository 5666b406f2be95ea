-- uses: distinct_edits
SELECT user_name, time_bucket(INTERVAL 3 SECOND, edit_ts) AS window_start, count(*) AS edits,
       coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS bytes_added,
       coalesce(-sum(change) FILTER (change < 0), 0)::BIGINT AS bytes_removed, sum(change)::BIGINT AS net_bytes
FROM distinct_edits
WHERE edit_ts IS NOT NULL
GROUP BY ALL
