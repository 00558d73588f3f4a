WITH @raw_histories
SELECT checksum, id, val, count(*) OVER (PARTITION BY checksum) AS copies
FROM anchored QUALIFY place = 1
