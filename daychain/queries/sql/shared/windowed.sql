windowed AS MATERIALIZED (
    SELECT *,
        [d FOR d IN active_days IF d.code >= 20130523 AND d.key >= (DATE $1 - 180)::VARCHAR]
            AS window_days,
        len(window_days)::INTEGER AS ndays_with_session_data,
        coalesce(window_days[1].key, '') AS chosen_date,
        coalesce(sha1(window_days[1].key || window_days[1].content), '') AS checksum
    FROM parsed
)
