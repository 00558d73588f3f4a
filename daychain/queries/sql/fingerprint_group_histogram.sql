WITH sizes AS (
    SELECT count(DISTINCT id) AS group_size, count(*) AS n FROM archive_days GROUP BY checksum
)
SELECT group_size, count(*) AS fingerprints,
       count(*) * group_size * (group_size - 1) // 2 AS pairs,
       sum(n - group_size)::BIGINT AS repeated_rows
FROM sizes GROUP BY group_size
