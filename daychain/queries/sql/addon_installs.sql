SELECT id, app_version, channel, addon['name'] AS name
FROM (SELECT id, app_version, channel, unnest(addons) AS addon FROM archive_wide)
