WITH @full_export,
@parsed(newest, '2014-03-06'),
counted AS (
    SELECT 'platform' AS report, app_version, channel, os, xpcomabi, NULL::VARCHAR AS name
    FROM parsed WHERE wide_valid
    UNION ALL
    SELECT 'platform', '0', '0', '0', '0', NULL FROM parsed WHERE NOT wide_valid
    UNION ALL
    SELECT 'addon', app_version, channel, NULL, NULL, unnest([a.key FOR a IN installs])
    FROM parsed WHERE wide_valid
)
SELECT *, count(*) AS cnt FROM counted GROUP BY ALL
