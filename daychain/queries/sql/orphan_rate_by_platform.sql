WITH @placed(archive_days),
judged AS (SELECT *, max(place) OVER (PARTITION BY id) > 1 AS is_orphan FROM placed),
counts AS (
    SELECT app_version, channel, os,
           count(DISTINCT id) AS reports, count(DISTINCT id) FILTER (is_orphan) AS orphans
    FROM judged GROUP BY ALL
)
SELECT *, orphans / reports AS orphan_rate FROM counts
