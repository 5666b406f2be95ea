-- uses: failure_rate_alarms_strict
SELECT package, first_start, second_start, failure_rate FROM failure_rate_alarms_strict
