SELECT group_name, topic, partition_id, next_offset
FROM group_commits
QUALIFY row_number() OVER (PARTITION BY group_name, topic, partition_id ORDER BY commit_ts DESC, commit_id DESC) = 1
