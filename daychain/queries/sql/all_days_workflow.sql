WITH @full_export,
@parsed(newest, '2014-03-06'),
@day_rows,
@placed(day_rows)
SELECT DISTINCT * EXCLUDE (checksum, day_key, place, winner_id, holders) FROM placed WHERE place > 1
