@split_lines,
@parsed(split_lines, '2014-01-15'),
@windowed('2014-01-15'),
dedup_rows AS (
    SELECT id, true AS valid, version, last_code, this_code, app_version, channel, os, xpcomabi,
           checksum, chosen_date, ndays, val
    FROM windowed WHERE dedup_valid
    UNION ALL
    SELECT id, false, 0, 0, 0, '0', '0', '0', '0', '', '', 0, val
    FROM windowed WHERE NOT dedup_valid
)
