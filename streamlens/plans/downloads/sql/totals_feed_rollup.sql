-- uses: download_window_totals
SELECT grain, date_trunc(grain, window_start) AS period_start, package,
       sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure,
       count(*) AS window_count, count(*) FILTER (failing) AS failing_windows
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM download_window_totals)
GROUP BY grain, period_start, ROLLUP (package)
