-- uses: stored_edits
SELECT user_name, count(*) AS edits, sum(change)::BIGINT AS net_bytes FROM stored_edits GROUP BY user_name
