placed AS (
    SELECT *,
        row_number() OVER best_first AS place,
        first_value(id) OVER best_first AS winner_id,
        count(*) OVER (PARTITION BY checksum) AS holders
    FROM (SELECT DISTINCT * FROM $1)
    WINDOW best_first AS (PARTITION BY checksum ORDER BY @best_first)
)
