SELECT * REPLACE (make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, make_timestamp(epoch_us(edit_ts)) AS edit_ts),
       coalesce(byte_diff, 0)::BIGINT AS change
FROM edit_events
