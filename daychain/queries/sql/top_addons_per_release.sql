WITH @installs,
totals AS (SELECT app_version, channel, count(*) AS total FROM valid_reports GROUP BY ALL),
counts AS (
    SELECT app_version, channel, name, count(DISTINCT id) AS reports FROM installs GROUP BY ALL
)
SELECT app_version, channel, name,
       (row_number() OVER (PARTITION BY app_version, channel ORDER BY reports DESC, name))::INTEGER
           AS place,
       reports, reports / total AS share
FROM counts JOIN totals USING (app_version, channel)
QUALIFY place <= 10
