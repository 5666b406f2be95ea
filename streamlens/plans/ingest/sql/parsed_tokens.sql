WITH judged AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrival_ts)) AS arrival_ts),
           string_split(rtrim(raw_line, ' '), ' ') AS pieces,
           CASE WHEN regexp_full_match(pieces[2], '[+-]?[0-9]+') THEN try_cast(pieces[2] AS INT) END AS number,
           CASE WHEN raw_line IS NULL THEN 'null_line'
                WHEN len(pieces) <> 2 THEN 'piece_count'
                WHEN number IS NULL THEN 'bad_value' END AS reason
    FROM token_lines
)
SELECT * EXCLUDE (pieces, number),
       CASE WHEN reason IS NULL THEN 'ok' WHEN reason = 'bad_value' THEN 'invalid' ELSE 'malformed' END AS parse_status,
       if(reason IS NULL, pieces[1], 'error') AS event_type,
       if(reason IS NULL, number, 0) AS event_value
FROM judged
