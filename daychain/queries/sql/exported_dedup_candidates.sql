-- Every report that the duplicate removal workflow may keep; it keeps one per group, at random.
WITH @text_export,
@parsed(exported, '2014-01-15'),
@windowed('2014-01-15')
SELECT this_code, last_code, checksum, chosen_date,
       count(*) OVER (PARTITION BY this_code, last_code, checksum) AS cnt, id, val
FROM windowed WHERE dedup_valid AND checksum <> ''
