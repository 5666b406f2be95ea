-- uses: readable_requests
WITH served AS (
    SELECT edge_host, time_bucket(INTERVAL 5 MINUTE, arrival_ts) AS slot_start, 1 AS requests, body_bytes
    FROM readable_requests
    UNION ALL
    SELECT edge_host, report_date + to_minutes(5 * slot), 0, 0
    FROM (SELECT DISTINCT edge_host, arrival_ts::DATE AS report_date FROM readable_requests), range(288) AS day(slot)
), slots AS (
    SELECT edge_host, slot_start, sum(requests) AS requests, sum(body_bytes)::DECIMAL(38, 0) AS bytes
    FROM served
    GROUP BY edge_host, slot_start
)
SELECT edge_host, slot_start::DATE AS report_date, sum(requests)::BIGINT AS requests, sum(bytes) AS total_bytes,
       first(slot_start ORDER BY bytes DESC, slot_start) AS peak_start, max(bytes) AS peak_bytes,
       list(bytes ORDER BY bytes)[274] AS p95_bytes
FROM slots
GROUP BY edge_host, report_date
