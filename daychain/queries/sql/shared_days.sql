WITH @placed(archive_days)
SELECT checksum, id, holders FROM placed WHERE holders > 1
