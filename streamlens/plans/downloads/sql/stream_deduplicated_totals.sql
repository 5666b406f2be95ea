-- uses: timed_requests
SELECT package, time_bucket(INTERVAL 10 SECOND, log_ts) AS window_start,
       sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure
FROM (SELECT DISTINCT edge_host, raw_line, package, log_ts, success, failure FROM timed_requests)
GROUP BY ALL
