WITH texts AS (
    SELECT * EXCLUDE (id, app_version, channel, os, xpcomabi, arch),
           nullif(regexp_replace(
               COLUMNS(['id', 'app_version', 'channel', 'os', 'xpcomabi', 'arch']),
               '[\t\r\n]', ' ', 'g'), '')
    FROM archive_wide
)
SELECT id, valid, version, last_code, this_code, app_version, channel, os, xpcomabi, addons, cpus,
       memory_in_mb, arch
FROM texts
