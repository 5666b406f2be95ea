-- uses: readable_requests, failure_incidents
WITH failed AS (
    SELECT incident.package, start_ts, status_code, edge_host, client,
           count(*) OVER (PARTITION BY incident.package, start_ts, status_code) AS status_lines,
           count(edge_host) OVER (PARTITION BY incident.package, start_ts, edge_host) AS host_lines
    FROM failure_incidents AS incident
    JOIN readable_requests AS line ON line.package = incident.package AND arrival_ts >= start_ts AND arrival_ts < end_ts
    WHERE status_code <> 200
)
SELECT package, start_ts, count(*) AS failed_lines,
       first(status_code ORDER BY status_lines DESC, status_code) AS top_status, max(status_lines) AS top_status_lines,
       first(edge_host ORDER BY host_lines DESC, edge_host) AS top_host, max(host_lines) AS top_host_lines,
       count(DISTINCT edge_host) AS hosts_hit, count(DISTINCT client) AS clients_hit
FROM failed
GROUP BY package, start_ts
