-- uses: parsed_requests, timed_requests
SELECT seq, line.time_text, log_ts, date_diff('millisecond', log_ts, line.arrival_ts) AS lag_ms
FROM parsed_requests AS line LEFT JOIN timed_requests USING (seq)
