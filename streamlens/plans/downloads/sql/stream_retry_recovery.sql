-- uses: readable_requests
SELECT failed.seq, failed.client, failed.package, failed.status_code, retry.seq AS recovery_seq,
       date_diff('millisecond', failed.arrival_ts, retry.arrival_ts) AS wait_ms
FROM (SELECT * FROM readable_requests WHERE failure = 1) AS failed
LEFT JOIN (SELECT * FROM readable_requests WHERE success = 1) AS retry
       ON retry.client = failed.client AND retry.package = failed.package
      AND retry.arrival_ts > failed.arrival_ts AND retry.arrival_ts <= failed.arrival_ts + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY failed.seq ORDER BY retry.arrival_ts, retry.seq) = 1
