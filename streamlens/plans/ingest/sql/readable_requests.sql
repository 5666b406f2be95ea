-- uses: parsed_requests
SELECT * FROM parsed_requests WHERE parse_status = 'ok'
