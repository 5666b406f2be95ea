-- uses: parsed_requests
SELECT package, date_trunc('minute', arrival_ts) AS window_start,
       (sum(epoch_ms(arrival_ts)) // count(*))::BIGINT AS mean_ms,
       sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure
FROM parsed_requests
GROUP BY ALL
