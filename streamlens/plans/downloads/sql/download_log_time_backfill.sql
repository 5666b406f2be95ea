-- uses: timed_requests
WITH totals AS (
    SELECT package, time_bucket(INTERVAL 10 SECOND, log_ts) AS window_start,
           sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure,
           arg_min(epoch_ms(log_ts), seq) AS first_ms,
           list_reduce(list(epoch_ms(log_ts) ORDER BY seq), lambda middle, ms: (middle + ms) // 2) AS midpoint_ms
    FROM timed_requests
    GROUP BY ALL
)
SELECT *, if(success < failure, lead(window_start) OVER alike, NULL) AS second_start,
       if(success < failure, failure + lead(failure) OVER alike, NULL)
           / (success + failure + lead(success + failure) OVER alike) AS failure_rate
FROM totals
WINDOW alike AS (PARTITION BY package, success < failure ORDER BY window_start)
