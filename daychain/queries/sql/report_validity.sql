WITH @raw_parsed
SELECT id, version, wide_valid, dedup_valid, lineage_valid, day_valid FROM parsed
