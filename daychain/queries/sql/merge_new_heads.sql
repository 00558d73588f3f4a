WITH @candidates,
stored AS (
    SELECT checksum, arg_min(id, place) AS previous_id
    FROM candidates WHERE this_code IS NULL OR this_code < 20140212 GROUP BY checksum
)
SELECT checksum, id, checksum_all, ndays_with_session_data, previous_id,
       CASE WHEN previous_id IS NULL THEN 'inserted'
            WHEN previous_id = id THEN 'kept'
            ELSE 'replaced' END AS change
FROM candidates LEFT JOIN stored USING (checksum) WHERE place = 1
