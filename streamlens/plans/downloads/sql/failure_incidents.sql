-- uses: download_window_totals
WITH marked AS (
    SELECT *, lag(failing) OVER history AND window_start <= lag(window_start) OVER history + INTERVAL 60 SECOND
              AS continues
    FROM download_window_totals
    WINDOW history AS (PARTITION BY package ORDER BY window_start)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY package ORDER BY window_start) AS run
    FROM marked
    WHERE failing
), runs AS (
    SELECT package, min(window_start) AS start_ts, max(window_end) AS end_ts, count(*) AS window_count,
           sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure
    FROM numbered
    GROUP BY package, run
    HAVING count(*) >= 2
)
SELECT runs.*, healthy.window_start AS recovered_ts
FROM runs
ASOF LEFT JOIN (SELECT * FROM download_window_totals WHERE NOT failing) AS healthy
     ON healthy.package = runs.package AND runs.end_ts <= healthy.window_start
