SELECT * FROM archive_wide ORDER BY id LIMIT 5000
