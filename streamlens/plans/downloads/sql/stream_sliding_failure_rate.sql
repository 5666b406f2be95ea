-- uses: readable_requests
SELECT package, window_start, sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure,
       sum(failure) / count(*) AS failure_rate
FROM (
    SELECT *, time_bucket(INTERVAL 10 SECOND, arrival_ts) - to_seconds(unnest(range(0, 60, 10))) AS window_start
    FROM readable_requests
)
GROUP BY ALL
HAVING count(*) >= 5 AND sum(success) < sum(failure)
