-- uses: release_requests
SELECT app, array_to_string(version, '.') AS app_version, hour_start, success,
       success / sum(success) OVER (PARTITION BY app, hour_start) AS hour_share,
       (sum(success) OVER (PARTITION BY app, version ORDER BY hour_start))::BIGINT AS running_success,
       version = max(version) OVER (PARTITION BY app ORDER BY hour_start) AS is_newest
FROM (
    SELECT app, version, date_trunc('hour', arrival_ts) AS hour_start, count(*) AS success
    FROM release_requests
    WHERE status_code = 200
    GROUP BY ALL
)
