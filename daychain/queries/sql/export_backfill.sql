SELECT DATE '2014-01-01' + 14 * floor((ts_ms - 1388534400000) / (14 * 86400000))::INTEGER
           AS slice_start,
       id, ts_ms, val
FROM report_cells
QUALIFY row_number() OVER (PARTITION BY slice_start, id ORDER BY ts_ms DESC) = 1
