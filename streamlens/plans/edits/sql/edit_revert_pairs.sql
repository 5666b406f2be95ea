-- uses: distinct_edits
SELECT seq AS first_seq, lead(seq) OVER page AS second_seq, channel, title, user_name AS reverted_user,
       lead(user_name) OVER page AS reverting_user, byte_diff,
       date_diff('millisecond', edit_ts, lead(edit_ts) OVER page) AS wait_ms
FROM distinct_edits
WHERE channel IS NOT NULL AND title IS NOT NULL AND edit_ts IS NOT NULL
WINDOW page AS (PARTITION BY channel, title ORDER BY edit_ts, seq)
QUALIFY change <> 0 AND lead(change) OVER page = -change AND reverting_user <> reverted_user
