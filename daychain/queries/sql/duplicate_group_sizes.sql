WITH @dedup_rows
SELECT this_code, last_code, checksum, count(*) AS cnt
FROM dedup_rows WHERE checksum <> '' GROUP BY ALL
