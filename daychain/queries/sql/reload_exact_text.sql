SELECT id, ts_ms, val FROM report_cells
