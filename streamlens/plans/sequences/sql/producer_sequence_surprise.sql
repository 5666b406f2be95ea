-- uses: token_event_table
WITH steps AS (
    SELECT producer_id, event_type, lead(event_type) OVER (PARTITION BY producer_id ORDER BY ts, seq) AS next_type
    FROM token_event_table
    WHERE producer_id IS NOT NULL
), scored AS (
    SELECT producer_id,
           log2((count(*) OVER (PARTITION BY event_type) + (SELECT count(DISTINCT event_type) FROM steps))
                / (count(*) OVER (PARTITION BY event_type, next_type) + 1)) AS surprise
    FROM steps
    WHERE next_type IS NOT NULL
)
SELECT producer_id, count(*) AS transitions, avg(surprise) AS mean_surprise, max(surprise) AS max_surprise
FROM scored
GROUP BY producer_id
