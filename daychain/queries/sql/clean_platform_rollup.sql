WITH @candidates
SELECT (3 - grouping(os) - grouping(channel) - grouping(app_version))::INTEGER AS level,
       os, channel, app_version, count(*) AS reports, count(*) FILTER (place = 1) AS heads
FROM candidates GROUP BY ROLLUP (os, channel, app_version) HAVING count(*) > 0
