-- uses: download_window_totals, failure_rate_alarms
SELECT 'totals_first' AS feed, package, first_ms AS time_ms, success, failure,
       NULL::DOUBLE AS failure_rate, NULL::BIGINT AS failure_rate_trunc
FROM download_window_totals
UNION ALL
SELECT 'totals_midpoint', package, midpoint_ms, success, failure, NULL, NULL FROM download_window_totals
UNION ALL
SELECT 'alarms', package, time_ms, NULL, NULL, failure_rate, failure_rate_trunc FROM failure_rate_alarms
