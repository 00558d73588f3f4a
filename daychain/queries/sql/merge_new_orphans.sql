WITH @placed(archive_days),
old_rows AS (
    SELECT id, row_number() OVER (PARTITION BY checksum ORDER BY place) AS old_place
    FROM placed WHERE thisping IS NULL OR thisping < '2014-02-12'
),
old_reports AS (SELECT id, max(old_place) > 1 AS was_orphan FROM old_rows GROUP BY id)
SELECT DISTINCT id,
       CASE was_orphan WHEN true THEN 'earlier' WHEN false THEN 'displaced' ELSE 'on_arrival' END
           AS status
FROM placed LEFT JOIN old_reports USING (id) WHERE place > 1
