-- uses: release_requests
SELECT * EXCLUDE (version), lag(app_version) OVER by_version AS previous_version,
       lag(failure_rate) OVER by_version AS previous_rate, failure_rate - previous_rate AS rate_change
FROM (
    SELECT app, version, array_to_string(version, '.') AS app_version, count(*) AS downloads,
           sum(failure)::BIGINT AS failure, sum(failure) / count(*) AS failure_rate
    FROM release_requests
    GROUP BY app, version
)
WINDOW by_version AS (PARTITION BY app ORDER BY version)
