WITH @parsed(report_cells, '2014-03-06')
SELECT DISTINCT id, ts_ms, reason, val FROM parsed WHERE NOT wide_valid
