SELECT user_id, event_id AS first_event_id, ts AS first_ts,
       lead(event_id) OVER along AS second_event_id, lead(ts) OVER along AS second_ts
FROM (SELECT DISTINCT user_id, make_timestamp(epoch_us(ts)) AS ts, event_id, event_type FROM events)
WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW along AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST)
QUALIFY event_type = 'view' AND lead(event_type) OVER along = 'click'
