-- uses: download_window_totals
WITH RECURSIVE severe AS (
    SELECT package, window_start, count(*) OVER (PARTITION BY package) AS severe_windows
    FROM download_window_totals
    WHERE failing AND failure >= 2
), links AS (
    SELECT one.package, other.package AS partner, one.severe_windows
    FROM severe AS one JOIN severe AS other ON other.window_start = one.window_start AND other.package <> one.package
    GROUP BY one.package, other.package, one.severe_windows, other.severe_windows
    HAVING count(*) >= 2 AND 10 * count(*) >= one.severe_windows + other.severe_windows - count(*)
), reach AS (
    SELECT package, package AS reached FROM links
    UNION
    SELECT reach.package, partner FROM reach JOIN links ON links.package = reached
)
SELECT package, group_key, count(*) OVER (PARTITION BY group_key) AS group_size, link_count, severe_windows
FROM (SELECT package, min(reached) AS group_key FROM reach GROUP BY package)
JOIN (SELECT package, severe_windows, count(*) AS link_count FROM links GROUP BY ALL) USING (package)
