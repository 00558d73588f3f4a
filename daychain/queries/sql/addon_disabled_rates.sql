WITH @installs,
counts AS (
    SELECT name, addon['version'] AS addon_version, count(*) AS installs,
           count(*) FILTER (addon['userDisabled'] = 'true') AS disabled,
           count(*) FILTER (addon['userDisabled'] = 'false') AS enabled
    FROM installs GROUP BY ALL
)
SELECT *, disabled / nullif(disabled + enabled, 0) AS disabled_rate FROM counts
