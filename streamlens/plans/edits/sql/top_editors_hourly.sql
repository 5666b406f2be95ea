-- uses: distinct_edits
SELECT channel, hour_start, if(net_bytes > 0, 'added', 'removed') AS direction,
       (row_number() OVER (PARTITION BY channel, hour_start, direction ORDER BY abs(net_bytes) DESC, user_name))::INT
           AS place,
       user_name, edits, net_bytes
FROM (
    SELECT channel, date_trunc('hour', arrival_ts) AS hour_start, user_name, count(*) AS edits,
           sum(change)::BIGINT AS net_bytes
    FROM distinct_edits
    GROUP BY ALL
)
WHERE user_name IS NOT NULL AND net_bytes <> 0
QUALIFY place <= 5
