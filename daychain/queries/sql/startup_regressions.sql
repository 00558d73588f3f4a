WITH @placed(archive_days),
measurements AS (
    SELECT DISTINCT id, channel, os, app_build_id, first_paint FROM archive_days
    WHERE first_paint >= 0 AND regexp_full_match(app_build_id, '[0-9]{14}')
      AND id NOT IN (SELECT id FROM placed WHERE id <> winner_id)
),
builds AS (
    SELECT channel, os, app_build_id, lag(app_build_id) OVER in_order AS previous_build_id,
           count(*) AS n, lag(count(*)) OVER in_order AS previous_n
    FROM measurements GROUP BY channel, os, app_build_id
    WINDOW in_order AS (PARTITION BY channel, os ORDER BY app_build_id)
),
compared AS (
    SELECT builds.*,
           sum(1 + sign(own.first_paint - other.first_paint)) / (2 * count(*)) AS slower_share
    FROM builds
    JOIN measurements own USING (channel, os, app_build_id)
    JOIN measurements other ON other.channel = builds.channel AND other.os = builds.os
                           AND other.app_build_id = builds.previous_build_id
    GROUP BY ALL
)
SELECT *, (slower_share - 0.5) * sqrt(12 * n * previous_n / (n + previous_n + 1)) AS z_score
FROM compared
