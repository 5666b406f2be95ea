WITH signs AS (SELECT DISTINCT edge_host, make_timestamp(epoch_us(arrival_ts)) AS last_seen_ts FROM access_lines)
SELECT *, lead(last_seen_ts) OVER (PARTITION BY edge_host ORDER BY last_seen_ts) AS resumed_ts
FROM signs
WHERE edge_host IS NOT NULL
QUALIFY coalesce(resumed_ts, (SELECT max(last_seen_ts) FROM signs)) > last_seen_ts + INTERVAL 300 SECOND
