-- uses: download_window_totals, failure_rate_alarms
SELECT totals.package, window_start, totals.success, totals.failure, first_ms, midpoint_ms, second_start, failure_rate
FROM download_window_totals AS totals
LEFT JOIN failure_rate_alarms AS alarm ON alarm.package = totals.package AND first_start = window_start
