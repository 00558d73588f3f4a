WITH @placed(archive_days),
orphans AS (SELECT DISTINCT id FROM placed WHERE place > 1),
saved AS (SELECT DISTINCT checksum, true AS is_saved FROM placed ANTI JOIN orphans USING (id)),
winners AS (
    SELECT checksum, row_number() OVER (ORDER BY @best_first) AS merit FROM placed WHERE place = 1
)
SELECT id, count(*) AS days, count(*) FILTER (place > 1) AS beaten_days,
       arg_min(winner_id, merit) FILTER (place > 1) AS beaten_by,
       count(*) FILTER (is_saved IS NULL) AS lost_days
FROM placed JOIN orphans USING (id) JOIN winners USING (checksum) LEFT JOIN saved USING (checksum)
GROUP BY id
