-- uses: edit_revert_pairs
WITH RECURSIVE links AS (
    SELECT DISTINCT reverted_user AS user_name, reverting_user AS opponent
    FROM edit_revert_pairs
    WHERE (reverting_user, reverted_user) IN (SELECT reverted_user, reverting_user FROM edit_revert_pairs)
), reach AS (
    SELECT user_name, user_name AS reached FROM links
    UNION
    SELECT reach.user_name, opponent FROM reach JOIN links ON links.user_name = reached
), members AS (
    SELECT user_name, min(reached) AS group_key FROM reach GROUP BY user_name
), reverts AS (
    SELECT one.group_key, count(*) AS group_reverts
    FROM edit_revert_pairs
    JOIN members AS one ON one.user_name = reverted_user
    JOIN members AS other ON other.user_name = reverting_user AND other.group_key = one.group_key
    GROUP BY ALL
)
SELECT user_name, group_key, count(*) OVER (PARTITION BY group_key) AS group_size, opponents, group_reverts
FROM members
JOIN (SELECT user_name, count(*) AS opponents FROM links GROUP BY user_name) USING (user_name)
JOIN reverts USING (group_key)
