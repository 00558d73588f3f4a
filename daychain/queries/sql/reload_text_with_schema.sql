WITH texts AS (
    SELECT valid, version, last_code, this_code, ndays, ndays_with_session_data,
           nullif(regexp_replace(
               COLUMNS(* EXCLUDE (
                   valid, version, last_code, this_code, ndays, ndays_with_session_data)),
               '[\t\r\n]', ' ', 'g'), '')
    FROM archive_lineage
)
SELECT id, valid, version, last_code, this_code, app_version, channel, os, xpcomabi,
       platform_build_id, app_build_id, checksum, checksum_all, chosen_date, ndays,
       ndays_with_session_data, country
FROM texts
