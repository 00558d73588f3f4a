@raw_parsed,
@windowed('2014-03-06'),
anchored AS (
    SELECT *,
        row_number() OVER (PARTITION BY checksum ORDER BY ndays_with_session_data DESC, id) AS place
    FROM windowed WHERE lineage_valid AND checksum <> ''
)
