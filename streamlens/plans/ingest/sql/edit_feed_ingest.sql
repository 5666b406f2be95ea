WITH documents AS (
    SELECT seq, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, try_cast(raw_line AS JSON) AS edit
    FROM edit_feed_lines
), members AS (
    SELECT *,
           if(json_type(edit, '$.user') = 'VARCHAR', edit ->> '$.user', NULL) AS user_name,
           if(json_type(edit, '$.byteDiff') LIKE '%BIGINT', try_cast(edit ->> '$.byteDiff' AS INT), NULL) AS byte_diff,
           if(json_type(edit, '$.timestamp') LIKE '%BIGINT', try_cast(edit ->> '$.timestamp' AS BIGINT), NULL) AS ms,
           coalesce(user_name <> '' AND byte_diff IS NOT NULL, false) AS ok
    FROM documents
)
SELECT seq, arrival_ts,
       CASE WHEN ok THEN 'ok' WHEN json_type(edit) = 'OBJECT' THEN 'invalid' ELSE 'malformed' END AS parse_status,
       if(ok, user_name, NULL) AS user_name,
       if(ok, byte_diff, NULL) AS byte_diff,
       if(ok AND ms BETWEEN 0 AND 253402300799999, make_timestamp(ms * 1000), NULL) AS edit_ts,
       if(ok AND json_type(edit, '$.channel') = 'VARCHAR', edit ->> '$.channel', NULL) AS channel,
       if(ok AND json_type(edit, '$.title') = 'VARCHAR', edit ->> '$.title', NULL) AS title,
       if(ok AND json_type(edit, '$.bot') = 'BOOLEAN', (edit ->> '$.bot') = 'true', NULL) AS is_bot
FROM members
