WITH @placed(archive_days),
unrepeated AS (SELECT checksum, id FROM archive_days GROUP BY checksum, id HAVING count(*) = 1)
SELECT DISTINCT * EXCLUDE (checksum, place, winner_id, holders)
FROM placed SEMI JOIN unrepeated USING (checksum, id) WHERE place > 1
