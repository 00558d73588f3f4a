SELECT checksum, (row_number() OVER (ORDER BY count(DISTINCT id) DESC, checksum))::INTEGER AS place,
       count(DISTINCT id) AS reports, count(DISTINCT (os, xpcomabi)) AS platforms,
       count(DISTINCT app_build_id) AS builds, count(DISTINCT country) AS countries
FROM archive_days GROUP BY checksum ORDER BY place LIMIT 100
