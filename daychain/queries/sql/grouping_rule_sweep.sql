WITH @candidates,
sizes AS (
    SELECT 'anchor' AS rule, count(*) AS n FROM candidates GROUP BY checksum
    UNION ALL
    SELECT 'anchor_ping', count(*) FROM candidates GROUP BY checksum, this_code
    UNION ALL
    SELECT 'anchor_pings', count(*) FROM candidates GROUP BY checksum, this_code, last_code
    UNION ALL
    SELECT 'anchor_platform', count(*) FROM candidates GROUP BY checksum, channel, os, xpcomabi
    UNION ALL
    SELECT 'chain', count(*) FROM candidates GROUP BY checksum_all
),
rules AS (
    SELECT unnest(['anchor', 'anchor_ping', 'anchor_pings', 'anchor_platform', 'chain']) AS rule
)
SELECT rule, count(n) AS survivors, coalesce(sum(n - 1), 0)::BIGINT AS removed,
       count(*) FILTER (n > 1) AS shared_groups, coalesce(max(n), 0) AS largest_group
FROM rules LEFT JOIN sizes USING (rule) GROUP BY rule
