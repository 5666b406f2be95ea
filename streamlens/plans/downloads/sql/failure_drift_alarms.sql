-- uses: download_window_totals
WITH RECURSIVE windows AS MATERIALIZED (
    SELECT package, window_start, 3 * failure - success AS change,
           row_number() OVER (PARTITION BY package ORDER BY window_start) AS step
    FROM download_window_totals
), scores AS (
    SELECT package, window_start, step, greatest(change, 0) AS drift_score FROM windows WHERE step = 1
    UNION ALL
    SELECT windows.package, windows.window_start, windows.step,
           greatest(if(drift_score >= 30, 0, drift_score) + change, 0)
    FROM scores JOIN windows ON windows.package = scores.package AND windows.step = scores.step + 1
)
SELECT package, window_start, drift_score, row_number() OVER (PARTITION BY package ORDER BY step) AS alarm_number
FROM scores
WHERE drift_score >= 30
