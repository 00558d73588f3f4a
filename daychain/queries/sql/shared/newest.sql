newest AS (
    SELECT * FROM report_cells WHERE $1
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC) = 1
)
