WITH @raw_parsed,
readable AS (SELECT * FROM parsed WHERE version IS NOT NULL),
dates AS (
    SELECT 'lastPingDate' AS field, lastping AS date_text, last_code AS code FROM readable
    UNION ALL
    SELECT 'thisPingDate', thisping, this_code FROM readable
    UNION ALL
    SELECT 'day', d.key, d.code FROM (SELECT unnest(days) AS d FROM readable)
)
SELECT field, date_text,
       CASE WHEN code = -1 THEN 'misshapen'
            WHEN @garbled(date_text) THEN 'garbled'
            WHEN code = 0 THEN 'too_old'
            WHEN code = 99999 THEN 'future'
            WHEN code IS NULL THEN 'impossible'
            ELSE 'ok' END AS verdict,
       code, count(*) AS cnt
FROM dates GROUP BY field, date_text, code
