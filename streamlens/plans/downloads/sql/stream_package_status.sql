-- uses: parsed_requests, download_window_totals
WITH windows AS (
    SELECT *, bool_and(failing) OVER (PARTITION BY package ORDER BY window_start DESC) AS in_streak
    FROM download_window_totals
)
SELECT package, max(window_start) AS last_window_start,
       arg_max(success, window_start) AS last_success, arg_max(failure, window_start) AS last_failure,
       count(*) FILTER (in_streak) AS failing_streak, greatest(count(*) FILTER (failing) - 1, 0) AS alarm_count,
       (SELECT max(arrival_ts) FROM parsed_requests AS line WHERE line.package = windows.package AND line.success = 1)
           AS last_success_ts
FROM windows
GROUP BY package
