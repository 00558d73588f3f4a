SELECT checksum, count(*) OVER (PARTITION BY checksum) AS members,
       id, thisping, ndays_with_session_data, total_time
FROM archive_days
QUALIFY members > 1 AND row_number() OVER (PARTITION BY checksum ORDER BY @best_first) = 1
