WITH segmented AS (
    SELECT seq, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, edge_host, raw_line,
           string_split(rtrim(raw_line, '"'), '"') AS segments,
           [regexp_replace(segment, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR segment IN segments[1:3]] AS trimmed
    FROM access_lines
), pieces AS (
    SELECT *, string_split(trimmed[1], '[')[2] AS bracketed,
           string_split(trimmed[2], ' ') AS request,
           string_split(trimmed[3], ' ') AS response,
           CASE WHEN regexp_full_match(response[1], '[+-]?[0-9]+') THEN try_cast(response[1] AS INT) END AS status_code
    FROM segmented
), judged AS (
    SELECT *, CASE WHEN raw_line IS NULL THEN 'null_line'
                   WHEN len(segments) < 4 THEN 'few_segments'
                   WHEN coalesce(bracketed, '') = '' THEN 'no_time'
                   WHEN len(request) < 2 THEN 'no_path'
                   WHEN regexp_full_match(request[2], '/+') THEN 'no_package'
                   WHEN status_code IS NULL THEN 'bad_status' END AS reason
    FROM pieces
)
SELECT seq, arrival_ts, edge_host, raw_line, reason, status_code,
       CASE WHEN reason IS NULL THEN 'ok'
            WHEN reason IN ('null_line', 'few_segments') THEN 'malformed'
            ELSE 'invalid' END AS parse_status,
       if(reason IS NULL, string_split(rtrim(request[2], '/'), '/')[-1], 'Illegal_MSG') AS package,
       (reason IS NULL AND status_code = 200)::BIGINT AS success,
       (reason IS NULL AND status_code <> 200)::BIGINT AS failure,
       if(reason IS NULL, left(bracketed, -1), NULL) AS time_text,
       string_split(trimmed[1], ' ')[1] AS client,
       request[1] AS http_method,
       request[2] AS request_path,
       if(regexp_full_match(response[2], '[0-9]{1,18}'), try_cast(response[2] AS BIGINT), NULL) AS body_bytes,
       segments[4] AS referrer,
       segments[6] AS agent
FROM judged
