WITH @raw_parsed,
fingerprints AS (
    SELECT d.key AS day_key, d.session, count(*) AS holders
    FROM (SELECT unnest(active_days) AS d FROM parsed WHERE day_valid)
    WHERE d.code >= 20130523 GROUP BY ALL
)
SELECT day_key::DATE AS active_date, sum(holders)::BIGINT AS reports, count(*) AS active_clients,
       sum(coalesce(json_array_length(session, '$.main'), 0))::BIGINT AS sessions,
       sum(holders) / count(*) AS inflation
FROM fingerprints GROUP BY day_key
