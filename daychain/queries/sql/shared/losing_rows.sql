@placed($1),
unrepeated AS (SELECT checksum, id FROM $1 GROUP BY checksum, id HAVING count(*) = 1),
losing_rows AS (
    SELECT * EXCLUDE (place, winner_id, holders)
    FROM placed SEMI JOIN unrepeated
      ON placed.checksum = unrepeated.checksum AND placed.id IS NOT DISTINCT FROM unrepeated.id
    WHERE place > 1
)
