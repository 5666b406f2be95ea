-- uses: readable_requests
WITH RECURSIVE fit AS (
    SELECT 0 AS pass, package, edge_host, count(*) AS downloads, sum(failure) AS failure,
           0::DOUBLE AS package_effect, 1::DOUBLE AS host_effect
    FROM readable_requests
    WHERE edge_host IS NOT NULL
    GROUP BY package, edge_host
    UNION ALL
    SELECT *, coalesce(sum(failure) OVER (PARTITION BY edge_host)
                       / nullif(sum(downloads * package_effect) OVER (PARTITION BY edge_host), 0), 0)
    FROM (
        SELECT pass + 1, package, edge_host, downloads, failure,
               coalesce(sum(failure) OVER (PARTITION BY package)
                        / nullif(sum(downloads * host_effect) OVER (PARTITION BY package), 0), 0) AS package_effect
        FROM fit
        WHERE pass < 10
    )
)
SELECT if(package IS NULL, 'host', 'package') AS kind, coalesce(package, edge_host) AS subject,
       sum(downloads)::BIGINT AS downloads, sum(failure)::BIGINT AS failure,
       if(package IS NULL, max(host_effect), max(package_effect)) AS effect
FROM fit
WHERE pass = 10
GROUP BY GROUPING SETS (package, edge_host)
