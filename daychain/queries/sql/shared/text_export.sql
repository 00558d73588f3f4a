@newest(ts_ms >= 1388534400000 AND ts_ms < 1389744000000),
exported AS (
    SELECT nullif(regexp_replace(id, '[\t\r\n]', ' ', 'g'), '') AS id,
           nullif(regexp_replace(val, '[\r\n]', ' ', 'g'), '') AS val
    FROM newest
)
