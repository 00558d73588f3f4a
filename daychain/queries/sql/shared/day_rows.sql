report_days AS (SELECT *, unnest(active_days) AS d FROM parsed WHERE day_valid),
day_rows AS (
    SELECT id, true AS valid, version, lastping, thisping, app_version, channel, os, xpcomabi,
           platform_build_id, app_build_id, md5(d.key || d.session) AS checksum, ndays,
           len(active_days)::INTEGER AS ndays_with_session_data, country, start_day, active_ticks,
           total_time, main, first_paint, session_restored, d.key AS day_key
    FROM report_days
)
