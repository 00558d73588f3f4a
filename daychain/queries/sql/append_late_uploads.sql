SELECT DISTINCT epoch_ms(ts_ms)::DATE AS upload_date, id, ts_ms, val,
       ts_ms >= epoch_ms(TIMESTAMP '2014-02-12') AS added
FROM report_cells
