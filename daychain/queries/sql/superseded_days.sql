WITH @placed(archive_days)
SELECT checksum, id, winner_id FROM placed WHERE place > 1
