-- uses: parsed_requests
SELECT seq, arrival_ts AS ts, package, success, failure, parse_status FROM parsed_requests
