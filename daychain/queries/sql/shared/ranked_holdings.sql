ranked_reports AS (
    SELECT id, min(place) AS place
    FROM (SELECT id, row_number() OVER (ORDER BY @best_first) AS place FROM archive_days)
    GROUP BY id
),
holdings AS (SELECT DISTINCT checksum, id, place FROM archive_days JOIN ranked_reports USING (id))
