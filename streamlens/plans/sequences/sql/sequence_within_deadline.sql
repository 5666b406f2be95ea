-- uses: token_event_table
WITH numbered AS (
    SELECT *, producer_id IS NULL AS is_anonymous, coalesce(producer_id, 0) AS sender,
           row_number() OVER (ORDER BY ts, seq) AS place
    FROM token_event_table
), waits AS (
    SELECT a.seq AS first_seq, a.producer_id, b.seq AS second_seq, date_diff('millisecond', a.ts, b.ts) AS wait_ms
    FROM (SELECT * FROM numbered WHERE is_a) AS a
    ASOF LEFT JOIN (SELECT * FROM numbered WHERE is_b) AS b
         ON a.is_anonymous = b.is_anonymous AND a.sender = b.sender AND a.place < b.place
)
SELECT first_seq, producer_id, if(wait_ms <= 5000, second_seq, NULL) AS second_seq,
       if(wait_ms <= 5000, wait_ms, NULL) AS wait_ms, (wait_ms <= 5000) IS NOT TRUE AS timed_out
FROM waits
