-- uses: readable_requests
WITH minutes AS (
    SELECT package, date_trunc('minute', arrival_ts) AS minute_start, count(*) AS downloads,
           sum(failure)::BIGINT AS failure
    FROM readable_requests
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(downloads) OVER day_before, 0)::BIGINT AS base_downloads,
           coalesce(sum(failure) OVER day_before, 0)::BIGINT AS base_failure
    FROM minutes
    WINDOW day_before AS (
        PARTITION BY package ORDER BY minute_start
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT *, (failure * (base_downloads + 2) - downloads * (base_failure + 1))
          / sqrt(downloads::DOUBLE * (base_failure + 1) * (base_downloads - base_failure + 1)) AS spike_score
FROM compared
WHERE downloads >= 5
