SELECT app_version, channel, addon['name'] AS name, count(*) AS cnt
FROM (SELECT app_version, channel, unnest(addons) AS addon FROM archive_wide)
GROUP BY ALL
