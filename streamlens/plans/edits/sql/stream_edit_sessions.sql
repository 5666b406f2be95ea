-- uses: distinct_edits
WITH marked AS (
    SELECT *, arrival_ts > lag(arrival_ts) OVER (PARTITION BY user_name ORDER BY arrival_ts) + INTERVAL 300 SECOND
              AS after_pause
    FROM distinct_edits
    WHERE user_name IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_name ORDER BY arrival_ts) AS pauses FROM marked
)
SELECT user_name, min(arrival_ts) AS session_start, max(arrival_ts) AS last_edit_ts, count(*) AS edits,
       sum(change)::BIGINT AS net_bytes, sum(abs(change))::BIGINT AS churn_bytes
FROM numbered
GROUP BY user_name, pauses
