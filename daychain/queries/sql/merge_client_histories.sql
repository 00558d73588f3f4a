WITH @raw_histories
SELECT checksum, d.key AS day_key, arg_min(id, place) AS source_id,
       arg_min(d.content, place) AS day_json, count(*) AS copies,
       count(DISTINCT d.content) AS variants
FROM (SELECT checksum, id, place, unnest(window_days) AS d FROM anchored)
GROUP BY ALL
