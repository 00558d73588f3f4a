WITH @raw_histories,
@day_rows,
@placed(day_rows),
resubmissions AS (
    SELECT id, row_number() OVER (PARTITION BY this_code, last_code, checksum ORDER BY id) AS place
    FROM windowed WHERE dedup_valid AND checksum <> ''
),
by_dedup AS (SELECT id, IF(place = 1, 'kept', 'removed') AS verdict FROM resubmissions),
by_lineage AS (SELECT id, IF(place = 1, 'kept', 'removed') AS verdict FROM anchored),
by_all_days AS (SELECT id, IF(max(place) = 1, 'kept', 'removed') AS verdict FROM placed GROUP BY id)
SELECT coalesce(by_dedup.verdict, 'skipped') AS dedup,
       coalesce(by_lineage.verdict, 'skipped') AS lineage,
       coalesce(by_all_days.verdict, 'skipped') AS all_days,
       count(*) AS reports
FROM reports
LEFT JOIN by_dedup USING (id) LEFT JOIN by_lineage USING (id) LEFT JOIN by_all_days USING (id)
GROUP BY ALL
