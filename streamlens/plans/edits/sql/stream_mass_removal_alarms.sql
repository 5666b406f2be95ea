-- uses: distinct_edits
SELECT user_name, window_start AS first_start, lead(window_start) OVER history AS second_start,
       net_bytes AS first_net_bytes, lead(net_bytes) OVER history AS second_net_bytes
FROM (
    SELECT user_name, time_bucket(INTERVAL 3 SECOND, arrival_ts) AS window_start, sum(change)::BIGINT AS net_bytes
    FROM distinct_edits
    GROUP BY ALL
)
WHERE user_name IS NOT NULL AND net_bytes <= -1000
WINDOW history AS (PARTITION BY user_name ORDER BY window_start)
QUALIFY second_start <= first_start + INTERVAL 600 SECOND
