SELECT checksum, count(*) AS estimate, (SELECT count(*) FROM archive_days) AS total_rows
FROM archive_days GROUP BY checksum HAVING 1000 * count(*) >= (SELECT count(*) FROM archive_days)
