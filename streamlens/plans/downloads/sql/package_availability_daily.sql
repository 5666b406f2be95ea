-- uses: download_window_totals, failure_rate_alarms
SELECT totals.package, window_start::DATE AS report_date,
       sum(totals.success)::BIGINT AS success, sum(totals.failure)::BIGINT AS failure,
       sum(totals.success) / sum(totals.success + totals.failure) AS success_rate,
       count(*) AS active_windows, count(*) FILTER (failing) AS failing_windows,
       count(*) FILTER (NOT failing) / count(*) AS availability, count(second_start) AS alarm_count
FROM download_window_totals AS totals
LEFT JOIN failure_rate_alarms AS alarm ON alarm.package = totals.package AND second_start = window_start
WHERE totals.success + totals.failure > 0
GROUP BY ALL
