WITH @installs,
machines AS (
    SELECT os, arch, count(*) AS reports,
           avg(cpus) FILTER (cpus > 0) AS mean_cpus,
           count(*) FILTER (memory_in_mb > 0) AS known_memory,
           list(memory_in_mb ORDER BY memory_in_mb) FILTER (memory_in_mb > 0) AS sizes
    FROM valid_reports GROUP BY ALL
)
SELECT * EXCLUDE (sizes),
       sizes[(known_memory + 1) // 2] AS median_memory_mb,
       sizes[(9 * known_memory + 9) // 10] AS p90_memory_mb
FROM machines
