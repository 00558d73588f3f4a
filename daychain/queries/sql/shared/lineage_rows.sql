@parsed($1, '2014-03-06'),
@windowed('2014-03-06'),
lineage_rows AS (
    SELECT id, true AS valid, version, last_code, this_code, app_version, channel, os, xpcomabi,
           platform_build_id, app_build_id, checksum,
           checksum || coalesce(array_to_string(
               [@crc32(day_text) FOR day_text IN [d.key || d.content FOR d IN window_days[2:]]], ''
           ), '') AS checksum_all,
           chosen_date, ndays, ndays_with_session_data, country
    FROM windowed WHERE lineage_valid
    UNION ALL
    SELECT id, false, 0, 0, 0, '0', '0', '0', '0', '0', '0', '', '', '', 0, 0, 'U/A'
    FROM windowed WHERE NOT lineage_valid
)
