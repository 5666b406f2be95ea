-- uses: download_window_totals, failure_rate_alarms
SELECT * FROM failure_rate_alarms AS alarm
WHERE NOT EXISTS (
    SELECT 1 FROM download_window_totals AS other
    WHERE other.package = alarm.package AND window_start > first_start AND window_start < second_start
)
