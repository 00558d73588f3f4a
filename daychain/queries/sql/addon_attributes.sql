WITH @raw_parsed,
addons AS (SELECT id, unnest(@addon_list) AS addon FROM parsed WHERE wide_valid)
SELECT id, addon['name'] AS addon_id,
       unnest(map_keys(addon)) AS attribute, unnest(map_values(addon)) AS value
FROM addons
