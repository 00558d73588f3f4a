valid_reports AS (SELECT DISTINCT ON (id) * FROM archive_wide WHERE valid),
installs AS (
    SELECT *, addon['name'] AS name
    FROM (SELECT id, app_version, channel, unnest(addons) AS addon FROM valid_reports)
    WHERE addon['name'] IS NOT NULL
)
