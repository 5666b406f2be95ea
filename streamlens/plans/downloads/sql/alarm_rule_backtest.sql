-- uses: readable_requests
WITH variants (window_seconds, success_rule, key_rule) AS (
    VALUES (10, 'only_200', 'full'), (10, 'only_200', 'no_query'),
           (10, 'no_error', 'full'), (10, 'no_error', 'no_query'),
           (60, 'only_200', 'full'), (60, 'only_200', 'no_query'),
           (60, 'no_error', 'full'), (60, 'no_error', 'no_query')
), windows AS (
    SELECT variants.*, if(key_rule = 'full', package, split_part(package, '?', 1)) AS key,
           time_bucket(to_seconds(window_seconds), arrival_ts) AS window_start,
           2 * count(*) FILTER (status_code BETWEEN 200 AND if(success_rule = 'only_200', 200, 399)) < count(seq)
               AS failing
    FROM variants LEFT JOIN readable_requests ON true
    GROUP BY ALL
), followed AS (
    SELECT *, lead(failing) OVER history AS next_fails,
           bool_or(failing) OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS fails_again
    FROM windows
    WINDOW history AS (PARTITION BY window_seconds, success_rule, key_rule, key ORDER BY window_start)
)
SELECT window_seconds, success_rule, key_rule, count(key) AS window_count, count(*) FILTER (failing) AS failing_windows,
       count(*) FILTER (failing AND fails_again) AS alarm_count,
       count(*) FILTER (failing AND next_fails) AS strict_alarm_count,
       count(DISTINCT key) FILTER (failing AND fails_again) AS alarmed_keys
FROM followed
GROUP BY ALL
