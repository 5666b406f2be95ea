-- uses: parsed_requests, download_window_totals
SELECT package, window_start, window_end, success, failure
FROM download_window_totals
WHERE window_end <= (SELECT max(arrival_ts) FROM parsed_requests) - INTERVAL 3500 MILLISECOND
