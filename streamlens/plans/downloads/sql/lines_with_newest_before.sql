-- uses: timed_requests
SELECT *, time_bucket(INTERVAL 10 SECOND, log_ts) + INTERVAL 10 SECOND AS window_end,
       max(log_ts) OVER (
           ORDER BY epoch_ms(time_bucket(INTERVAL 5 SECOND, arrival_ts))
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_before
FROM timed_requests
