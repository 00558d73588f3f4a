WITH RECURSIVE @ranked_holdings,
spokes AS (SELECT DISTINCT id, min(id) OVER (PARTITION BY checksum) AS hub FROM holdings),
links AS (SELECT id AS a, hub AS b FROM spokes UNION SELECT hub, id FROM spokes),
reached(id, origin) AS (
    SELECT id, id FROM spokes GROUP BY id HAVING min(hub) = id
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b
),
members AS (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       first_value(id) OVER (PARTITION BY cluster_id ORDER BY place) AS head_id
FROM members JOIN ranked_reports USING (id)
