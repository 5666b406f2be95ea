-- uses: lines_with_newest_before
WITH delays AS (
    SELECT unnest([0, 1000, 2000, 3500, 10000, 60000, 600000])::BIGINT AS delay_ms
), windows AS (
    SELECT delay_ms, count(seq) AS lines,
           count(*) FILTER (window_end <= newest_before - to_milliseconds(delay_ms)) AS dropped
    FROM delays LEFT JOIN lines_with_newest_before ON true
    GROUP BY delay_ms, package, window_end
)
SELECT delay_ms, sum(lines)::BIGINT AS timed_lines, sum(dropped)::BIGINT AS dropped_lines,
       count(*) FILTER (dropped > 0) AS damaged_windows,
       count(*) FILTER (dropped > 0 AND dropped = lines) AS vanished_windows
FROM windows
GROUP BY delay_ms
