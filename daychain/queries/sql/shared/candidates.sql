candidates AS (
    SELECT *,
        row_number() OVER (PARTITION BY checksum ORDER BY ndays_with_session_data DESC, id) AS place
    FROM (SELECT DISTINCT * FROM archive_lineage WHERE valid AND chosen_date <> '')
)
