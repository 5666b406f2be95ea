-- uses: download_window_totals, stream_closed_windows
SELECT package, window_start, 'open' AS kind, success, failure
FROM download_window_totals ANTI JOIN stream_closed_windows USING (package, window_start)
UNION ALL
SELECT package, max(window_start), 'waiting', arg_max(success, window_start), arg_max(failure, window_start)
FROM stream_closed_windows
WHERE success < failure
GROUP BY package
