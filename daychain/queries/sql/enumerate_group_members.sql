WITH @placed(archive_days)
SELECT checksum, id, place AS idx, holders AS group_size FROM placed
