WITH @raw_parsed
SELECT id, version, app_version, channel, os, xpcomabi, platform_build_id, app_build_id, cpus,
       memory_in_mb, arch, start_day, active_ticks, total_time, main, first_paint, session_restored
FROM parsed WHERE version IN (2, 3)
