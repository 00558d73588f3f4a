WITH @placed(archive_days)
SELECT id, count(*) AS days, max(thisping) AS thisping
FROM placed GROUP BY id HAVING max(holders) = 1
