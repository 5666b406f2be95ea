-- uses: timed_requests
WITH on_arrival AS (
    SELECT package, time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start, sum(success) AS s, sum(failure) AS f
    FROM timed_requests GROUP BY ALL
), on_log AS (
    SELECT package, time_bucket(INTERVAL 10 SECOND, log_ts) AS window_start, sum(success) AS s, sum(failure) AS f
    FROM timed_requests GROUP BY ALL
)
SELECT package, window_start,
       coalesce(on_arrival.s, 0)::BIGINT AS arrival_success, coalesce(on_arrival.f, 0)::BIGINT AS arrival_failure,
       coalesce(on_log.s, 0)::BIGINT AS log_success, coalesce(on_log.f, 0)::BIGINT AS log_failure,
       CASE WHEN arrival_success < arrival_failure THEN if(log_success < log_failure, 'both', 'arrival')
            ELSE if(log_success < log_failure, 'log', 'neither') END AS failing_on
FROM on_arrival FULL JOIN on_log USING (package, window_start)
WHERE arrival_success <> log_success OR arrival_failure <> log_failure
