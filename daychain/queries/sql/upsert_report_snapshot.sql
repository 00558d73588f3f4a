WITH @newest(true),
stored AS (
    SELECT id, max(ts_ms) AS previous_ts_ms
    FROM report_cells WHERE ts_ms < 1392163200000 GROUP BY id
)
SELECT id, ts_ms, val,
       CASE WHEN previous_ts_ms IS NULL THEN 'inserted'
            WHEN previous_ts_ms = ts_ms THEN 'kept'
            ELSE 'updated' END AS change,
       previous_ts_ms
FROM newest LEFT JOIN stored USING (id)
