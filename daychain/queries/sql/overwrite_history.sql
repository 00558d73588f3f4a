SELECT id, ts_ms,
       row_number() OVER uploads AS revision,
       lead(ts_ms) OVER uploads AS until_ms,
       row_number() OVER uploads > 1 AND val IS NOT DISTINCT FROM lag(val) OVER uploads AS unchanged
FROM (SELECT DISTINCT * FROM report_cells)
WINDOW uploads AS (PARTITION BY id ORDER BY ts_ms)
