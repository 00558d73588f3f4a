WITH @candidates,
cuts AS (
    SELECT checksum, checksum_all, unnest(range(40, length(checksum_all) - 7, 8)) AS cut
    FROM candidates
),
continuations AS (
    SELECT checksum, left(checksum_all, cut) AS stem, (cut // 8 - 4)::INTEGER AS shared_days,
           substr(checksum_all, cut + 1, 8) AS continuation, count(*) AS n
    FROM cuts GROUP BY ALL
)
SELECT checksum, stem, shared_days,
       count(*) AS branches, sum(n)::BIGINT AS reports, max(n) AS largest_branch
FROM continuations GROUP BY ALL HAVING count(*) > 1
