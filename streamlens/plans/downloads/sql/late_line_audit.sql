-- uses: lines_with_newest_before
SELECT seq, edge_host, package, log_ts, newest_before - INTERVAL 3500 MILLISECOND AS watermark_ts,
       date_diff('millisecond', log_ts, watermark_ts) AS behind_ms, window_end <= watermark_ts AS dropped
FROM lines_with_newest_before
WHERE log_ts < watermark_ts
