-- uses: failure_rate_alarms
SELECT package, first_start, second_start, failure_rate
FROM failure_rate_alarms
WHERE second_start <= first_start + INTERVAL 600 SECOND
