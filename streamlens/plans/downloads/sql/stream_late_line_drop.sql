-- uses: timed_requests
WITH delivered AS (
    SELECT *, 8 * (seq::HUGEINT - (SELECT min(seq) FROM access_lines))
              // (SELECT max(seq)::HUGEINT - min(seq) + 1 FROM access_lines) AS delivery,
           time_bucket(INTERVAL 10 SECOND, log_ts) AS window_start
    FROM timed_requests
), marks AS (
    SELECT delivery, max(max(log_ts)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - INTERVAL 3500 MILLISECOND AS watermark
    FROM delivered
    GROUP BY delivery
)
SELECT package, window_start, sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure
FROM delivered JOIN marks USING (delivery)
WHERE watermark IS NULL OR window_start + INTERVAL 10 SECOND > watermark
GROUP BY ALL
