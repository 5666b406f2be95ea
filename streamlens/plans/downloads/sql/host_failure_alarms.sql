-- uses: readable_requests
WITH lines AS (
    SELECT *, date_trunc('minute', arrival_ts) AS minute_start FROM readable_requests WHERE edge_host IS NOT NULL
), failing AS (
    SELECT edge_host, minute_start FROM lines GROUP BY ALL HAVING sum(success) < sum(failure)
), alarms (edge_host, first_start) AS (
    SELECT * FROM failing INTERSECT SELECT edge_host, minute_start - INTERVAL 1 MINUTE FROM failing
), covered AS (
    SELECT alarms.*, package, success, failure, lines.edge_host = alarms.edge_host AS own
    FROM alarms JOIN lines ON minute_start BETWEEN first_start AND first_start + INTERVAL 1 MINUTE
)
SELECT edge_host, first_start, (sum(success) FILTER (own))::BIGINT AS success,
       (sum(failure) FILTER (own))::BIGINT AS failure, avg(failure) FILTER (own) AS failure_rate,
       count(DISTINCT package) FILTER (own AND failure = 1) AS packages_hit,
       avg(failure) FILTER (NOT own) AS others_failure_rate
FROM covered
GROUP BY ALL
