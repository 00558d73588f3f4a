WITH @newest(ts_ms >= 1388534400000 AND ts_ms < 1389744000000),
cells AS (SELECT DISTINCT * FROM report_cells)
SELECT epoch_ms(ts_ms)::DATE AS upload_date, id, ts_ms, cells.val,
       newest.id IS NOT NULL AS exported
FROM cells LEFT JOIN newest USING (id, ts_ms)
