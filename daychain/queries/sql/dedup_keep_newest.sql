WITH @dedup_rows
SELECT checksum, id, this_code, ndays, val, count(*) OVER (PARTITION BY checksum) - 1 AS removed
FROM dedup_rows WHERE checksum <> ''
QUALIFY row_number() OVER (
    PARTITION BY checksum ORDER BY this_code DESC NULLS LAST, ndays DESC, id NULLS LAST, val) = 1
