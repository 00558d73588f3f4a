WITH @raw_parsed,
@day_rows,
@placed(day_rows),
outcomes AS (SELECT id, max(place) AS worst_place, max(holders) AS holders FROM placed GROUP BY id)
SELECT id, val,
       CASE WHEN holders IS NULL THEN 'unchecked' WHEN holders = 1 THEN 'alone' ELSE 'head' END
           AS reason
FROM reports LEFT JOIN outcomes USING (id) WHERE coalesce(worst_place, 1) = 1
