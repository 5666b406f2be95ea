-- uses: readable_requests
SELECT seq, arrival_ts, arrival_ts::DATE AS arrival_date, edge_host, client, http_method, request_path, package,
       status_code, body_bytes, referrer, agent
FROM readable_requests
