-- uses: parsed_requests, parsed_tokens
SELECT 'access' AS feed, seq, arrival_ts, parse_status, reason, raw_line FROM parsed_requests WHERE parse_status <> 'ok'
UNION ALL
SELECT 'tokens', seq, arrival_ts, parse_status, reason, raw_line FROM parsed_tokens WHERE parse_status <> 'ok'
