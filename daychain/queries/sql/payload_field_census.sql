WITH RECURSIVE @raw_parsed,
members(id, version, path, name, value) AS (
    SELECT id, version, []::VARCHAR[], '', doc FROM parsed WHERE version IS NOT NULL
    UNION ALL
    SELECT id, version,
           list_append(path, IF(
               path = ['data', 'days']
               OR (name = 'org.example.addons.active' AND child.key <> '_v'),
               '*', child.key)),
           child.key, child.value
    FROM (
        SELECT id, version, path, name,
               unnest(map_entries(TRY_CAST(value AS MAP(VARCHAR, JSON)))) AS child
        FROM members WHERE json_type(value) = 'OBJECT'
    )
)
SELECT version, array_to_string(path, '/') AS path,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(value)), 'null') END AS json_type,
       count(*) AS members, count(DISTINCT id) AS reports
FROM members WHERE len(members.path) > 0 GROUP BY 1, 2, 3
