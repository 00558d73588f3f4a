WITH @candidates,
steps AS (
    SELECT checksum, app_version AS to_version, lag(app_version) OVER (
        PARTITION BY checksum ORDER BY this_code, ndays_with_session_data, id) AS from_version
    FROM candidates WHERE this_code >= 20130523
)
SELECT from_version, to_version, count(*) AS moves, count(DISTINCT checksum) AS histories
FROM steps WHERE from_version <> to_version GROUP BY ALL
