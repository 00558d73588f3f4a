WITH @raw_parsed,
@day_rows
SELECT id, day_key, checksum, count(*) OVER same_day AS holders, min(id) OVER same_day AS first_id
FROM day_rows WINDOW same_day AS (PARTITION BY checksum)
