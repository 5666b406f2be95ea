-- uses: last_commits
SELECT group_name, topic, partition_id, next_offset, max(record_offset) + 1 AS end_offset,
       if(end_offset < next_offset, 0, end_offset - next_offset) AS offset_lag,
       if(next_offset IS NULL, NULL, count(DISTINCT record_offset) FILTER (record_offset >= next_offset))
           AS unread_records,
       make_timestamp(min(epoch_us(record_ts)) FILTER (record_offset >= next_offset)) AS oldest_unread_ts
FROM last_commits LEFT JOIN topic_records USING (topic, partition_id)
GROUP BY group_name, topic, partition_id, next_offset
