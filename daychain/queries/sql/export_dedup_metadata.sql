WITH @dedup_rows
SELECT * FROM dedup_rows
