reports AS (SELECT DISTINCT * FROM raw_reports),
@parsed(reports, '2014-03-06')
