-- The points that the usage segments divide.
WITH @raw_histories,
used AS (
    SELECT id, coalesce(json_array_length(d.session, '$.main'), 0) AS sessions,
           [@integer(sent) FOR sent IN json_extract_string(d.session, '$.cleanTotalTime[*]')]
               AS lengths
    FROM (SELECT id, unnest(window_days) AS d FROM anchored WHERE place = 1)
)
SELECT id, count(*)::INTEGER AS days, sum(sessions)::BIGINT AS sessions,
       coalesce(sum(list_sum([n FOR n IN lengths IF n >= 0])), 0)::BIGINT AS seconds
FROM used GROUP BY id
