-- A payload's bytes, in hexadecimal, are cut into whole characters and broken-off beginnings of one.
WITH pieces AS (
    SELECT DISTINCT topic, partition_id, record_offset, make_timestamp(epoch_us(record_ts)) AS record_ts, record_key,
           regexp_extract_all(
               hex(payload),
               '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|ED[89]|E[1-9A-CEF][89AB]).(?:[89AB].)?'
               || '|(?:F0[9AB]|F48|F[1-3][89AB]).(?:[89AB].){0,2}|..'
           ) AS characters
    FROM topic_records
)
SELECT * EXCLUDE (characters),
       CASE WHEN len(characters) = 0 THEN ''
            ELSE decode(unhex(array_to_string(
                [if(regexp_full_match(bytes, '[0-7].|[CD].{3}|E.{5}|F.{7}'), bytes, 'EFBFBD') FOR bytes IN characters],
                ''
            ))) END AS raw_line
FROM pieces
