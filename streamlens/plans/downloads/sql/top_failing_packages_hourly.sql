-- uses: readable_requests
WITH hours AS (
    SELECT date_trunc('hour', arrival_ts) AS hour_start, package,
           sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure
    FROM readable_requests
    GROUP BY ALL
)
SELECT now.hour_start,
       (row_number() OVER (PARTITION BY now.hour_start ORDER BY now.failure DESC, now.package))::INT AS place,
       now.package, now.success, now.failure,
       now.failure / sum(now.failure) OVER (PARTITION BY now.hour_start) AS failure_share,
       coalesce(earlier.failure, 0) AS previous_failure
FROM hours AS now
LEFT JOIN hours AS earlier ON earlier.package = now.package AND earlier.hour_start = now.hour_start - INTERVAL 1 HOUR
WHERE now.failure > 0
QUALIFY place <= 10
