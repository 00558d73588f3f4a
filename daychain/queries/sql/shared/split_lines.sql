split_lines AS (
    SELECT raw_line,
           strpos(raw_line, chr(9)) AS tab,
           nullif(split_part(raw_line, chr(9), 1), '') AS id,
           CASE WHEN tab > 0 THEN nullif(substr(raw_line, tab + 1), '') END AS val
    FROM export_lines
)
