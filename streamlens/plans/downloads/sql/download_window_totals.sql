-- uses: parsed_requests
SELECT package, time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start,
       window_start + INTERVAL 10 SECOND AS window_end,
       sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure, sum(success) < sum(failure) AS failing,
       arg_min(epoch_ms(arrival_ts), seq) AS first_ms,
       list_reduce(list(epoch_ms(arrival_ts) ORDER BY seq), lambda middle, ms: (middle + ms) // 2) AS midpoint_ms
FROM parsed_requests
GROUP BY package, window_start
