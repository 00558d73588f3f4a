WITH @losing_rows(archive_days)
SELECT DISTINCT * EXCLUDE (checksum) FROM losing_rows
