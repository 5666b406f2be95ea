-- uses: download_window_totals
SELECT *, failure / (success + failure) AS failure_rate, failure // (success + failure) AS failure_rate_trunc
FROM (
    SELECT package, window_start AS first_start, lead(window_start) OVER history AS second_start,
           midpoint_ms AS time_ms,
           success + lead(success) OVER history AS success, failure + lead(failure) OVER history AS failure
    FROM download_window_totals
    WHERE failing
    WINDOW history AS (PARTITION BY package ORDER BY window_start)
)
WHERE second_start IS NOT NULL
