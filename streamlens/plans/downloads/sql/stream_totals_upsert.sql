-- uses: timed_requests
SELECT package, date_trunc('minute', log_ts) AS window_start,
       sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure, sum(success) < sum(failure) AS failing,
       max(seq) AS last_seq
FROM timed_requests
GROUP BY ALL
