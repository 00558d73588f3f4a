WITH @parsed(raw_reports, '2014-03-06'),
judged AS (
    SELECT version,
           unnest(['wide', 'dedup', 'lineage', 'day']) AS profile,
           unnest([wide_valid, dedup_valid, lineage_valid, day_valid]) AS valid
    FROM parsed
)
SELECT profile, 'v' || version AS counter, count(*) AS n
FROM judged WHERE version IS NOT NULL GROUP BY ALL
UNION ALL
SELECT profile, 'errors', count(*)
FROM judged WHERE NOT valid AND (profile = 'wide' OR version IS NULL OR version = 2)
GROUP BY profile
