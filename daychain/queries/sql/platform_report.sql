SELECT app_version, channel, os, xpcomabi, count(*) AS cnt FROM archive_wide GROUP BY ALL
